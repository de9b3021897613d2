"""Format conversations for training and parse them back, entirely in Spark SQL.

A message consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Consecutive turns with the same role are merged into one message, separated by ``<|im_sep|>``. To
prevent special-token injection, each ``<|`` in the text is escaped with a backslash between the two
characters. Pairs that already have backslashes between them get one more.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platesift.llm.cluster import skew_safe_join, stored, sanitize_text
from platesift.operators.ordered_groups import OrderedGroups, RunningAggregate

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_LAST_RANGE = 2**63 - 1


def format_conversations(
    turns: DataFrame,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 512,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return each conversation's ID, ``part``, formatted ``text`` and ``loss_spans``.

    Spans are the zero-based ``(start, end)`` code point offsets of the trained roles' texts. Each
    part holds at most ``turns_per_part`` turns, so very long conversations span several rows. A
    part is identified by a ``range`` of that many turn numbers and a ``section``, which is 0 unless
    duplicate turn numbers overflow the range. Most conversations have one part; for the rest,
    concatenating the parts in order gives the full conversation.

    Null texts and roles become empty strings. Null turn numbers sort last. Ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ID form one conversation. Other
    columns are ignored, and empty input gives an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    normalized = turns.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).cast("long").alias("turn"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )
    turn_range = F.coalesce(F.expr(f"turn div {turns_per_part}"), F.lit(_LAST_RANGE))
    keyed = normalized.select(
        F.struct("id", turn_range.alias("range")).alias("key"),
        F.struct("turn", "role", "text").alias("turn"),
    )
    grouped = (
        _with_section(keyed, turns_per_part)
        .groupBy("key", "section")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("key.id", F.struct("key.range", "section").alias("part"), "turns")
    )
    rendered = grouped.select(
        "id", "part", _render_turns(F.col("turns"), trained_roles).alias("pieces")
    )
    turn_strings = F.transform(
        "pieces", lambda turn: F.concat(turn.before, turn.text, turn.after)
    )
    return rendered.select(
        F.col("id").alias(id_column),
        "part",
        F.array_join(turn_strings, "").alias("text"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the ``(role, text)`` of each original turn."""

    def parse_message(message: Column) -> Column:
        role = F.url_decode(F.substr(message[0], F.lit(len(START) + 1)))
        return F.transform(
            F.split(message[1], re.escape(SEPARATOR), -1),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, re.escape(END), -1), "")
    header_body_pairs = F.transform(messages, lambda message: F.split(message, "\n", 2))
    return F.flatten(F.transform(header_body_pairs, parse_message))


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the original texts covered by the loss spans, in order."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substr(formatted, span.start + 1, span.end - span.start))

    return F.transform(loss_spans, extract_span)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _with_section(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a ``section`` column splitting each ``key`` into ordered chunks of up to ``max_rows``."""
    counts = df.groupBy("key").count()
    oversized_keys = stored(counts.filter(F.col("count") > max_rows).select("key"))
    if oversized_keys.isEmpty():
        return df.selectExpr("*", "0L AS section")
    turn_counts = stored(
        skew_safe_join(df, oversized_keys, ["key"], "left_semi")
        .groupBy("key", "turn")
        .count()
    )
    first_rank = F.zeroifnull("before")
    ranked = (
        OrderedGroups(turn_counts, ["key"], "turn")
        .with_running(turn_counts, {"before": RunningAggregate(F.sum, F.col("count"))})
        .select(
            "key",
            "turn",
            F.explode(F.sequence(first_rank, first_rank + F.col("count") - 1)).alias(
                "rank"
            ),
        )
    )
    unsplit = skew_safe_join(df, oversized_keys, ["key"], "left_anti").selectExpr(
        "*", "0L AS section"
    )
    return unsplit.union(ranked.selectExpr("key", "turn", f"rank div {max_rows}"))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns into runs of ``role``, ``first`` index and ``size``."""

    def make_message(role: Column, first: Column, size: Column) -> Column:
        return F.struct(role.alias("role"), first.alias("first"), size.alias("size"))

    def merge_turn(messages: Column, role: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        extended = make_message(role, last["first"], last["size"] + 1)
        new_message = make_message(
            role, F.coalesce(last["first"] + last["size"], F.lit(1)), F.lit(1)
        )
        preceding = F.slice(messages, 1, F.size(messages) - 1)
        return F.when(last.role == role, F.array_append(preceding, extended)).otherwise(
            F.array_append(messages, new_message)
        )

    initial = F.array().cast("array<struct<role string, first int, size int>>")
    return F.aggregate(turns["role"], initial, merge_turn)


def _render_turns(turns: Column, trained_roles: Sequence[str]) -> Column:
    """Render each turn as escaped ``text``, ``before``/``after`` markup and a ``trained`` flag."""

    def render_message(message: Column) -> Column:
        header = F.concat(F.lit(START), F.url_encode(message.role), F.lit("\n"))
        return F.transform(
            F.slice(turns, message["first"], message["size"]),
            lambda turn, index: F.struct(
                F.when(index == 0, header).otherwise(SEPARATOR).alias("before"),
                escape(turn.text).alias("text"),
                F.when(index == message["size"] - 1, END).otherwise("").alias("after"),
                message.role.isin(list(trained_roles)).alias("trained"),
            ),
        )

    return F.flatten(F.transform(_merge_consecutive_turns(turns), render_message))


def _loss_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.reach + F.length(turn.before)
        end = start + F.length(turn.text)
        extended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.trained, extended).otherwise(acc.spans)
        return F.struct(
            spans.alias("spans"), (end + F.length(turn.after)).alias("reach")
        )

    initial = F.struct(F.array(), F.lit(0)).cast(
        "struct<spans array<struct<start int, end int>>, reach int>"
    )
    return F.aggregate(rendered_turns, initial, accumulate_spans, lambda acc: acc.spans)
