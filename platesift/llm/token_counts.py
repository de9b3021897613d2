"""Exact token counts for every text prefix, to truncate and check budgets without re-encoding."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platesift.llm.arrays import to_list_array, lengths_to_offsets
from platesift.llm.cluster import make_text_udf, sanitize_text
from platesift.llm.pieces import TABLE_BYTES, load_model, read_model, with_leading_space


def count_tokens(
    documents: DataFrame,
    model_path: str | None = None,
    *,
    budgets: Sequence[int] = (),
    keep_prefix_counts: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` (the SentencePiece token count, excluding BOS and EOS) and ``fit_chars``.

    Both are derived from the per-prefix token counts. For each of ``budgets``, ``fit_chars`` holds
    the character length of the longest prefix that fits the budget when encoded on its own. With
    ``keep_prefix_counts``, the counts are also added as ``prefix_counts``, one per character, for
    later use with :func:`tokens_in_prefix` and :func:`max_chars_within_budget`.

    Null or empty text has zero tokens. Each row is counted independently and in full, so duplicate
    rows are preserved. Other columns pass through, unless an added column has the same name.
    """
    fields = {"n_tokens": "long", "fit_chars": "array<long>"}
    if keep_prefix_counts:
        fields["prefix_counts"] = "array<int>"
    count_udf = make_text_udf(
        documents.sparkSession,
        partial(_count, read_model(model_path), tuple(budgets), keep_prefix_counts),
        ", ".join(f"{name} {data_type}" for name, data_type in fields.items()),
        TABLE_BYTES,
    )
    counts = count_udf(sanitize_text(text_column))
    return documents.withColumns({name: counts[name] for name in fields})


def tokens_in_prefix(prefix_counts: Column, num_chars: Column) -> Column:
    """Return the number of tokens needed to encode the first ``num_chars`` characters."""
    prefix_length = F.least(num_chars, F.array_size(prefix_counts)).cast("int")
    return F.when(prefix_length > 0, F.get(prefix_counts, prefix_length - 1)).otherwise(
        0
    )


def max_chars_within_budget(prefix_counts: Column, budget: Column) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Adding a character can lower the token count, so the search runs backwards from the end.
    """
    within_budget = F.transform(F.reverse(prefix_counts), lambda count: count <= budget)
    position_from_end = F.nullif(F.array_position(within_budget, True), F.lit(0))
    return F.coalesce(F.array_size(prefix_counts) + 1 - position_from_end, F.lit(0))


def truncate_to_budget(
    documents: DataFrame,
    budget: int,
    model_path: str | None = None,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Truncate each text to its longest prefix of at most ``budget`` tokens. Null becomes empty."""
    count_udf = make_text_udf(
        documents.sparkSession,
        partial(_count, read_model(model_path), (budget,), False),
        "n_tokens long, fit_chars array<long>",
        TABLE_BYTES,
    )
    text = sanitize_text(text_column)
    return documents.withColumn(
        text_column, F.left(text, count_udf(text)["fit_chars"][0].cast("int"))
    )


def _count(
    model: bytes, budgets: tuple[int, ...], keep: bool, texts: pa.Array
) -> pa.Array:
    raw_counts = load_model(model).table(with_leading_space(texts)).counts()
    lengths = raw_counts.value_lengths().to_numpy()
    is_nonempty = lengths > 0
    leading_space_indices = raw_counts.offsets.to_numpy()[:-1][is_nonempty]
    counts = np.delete(raw_counts.values.to_numpy(), leading_space_indices)
    offsets = lengths_to_offsets(lengths - is_nonempty)

    totals = np.zeros(len(texts), np.int64)
    totals[is_nonempty] = counts[offsets[1:][is_nonempty] - 1]
    max_chars = np.repeat(np.diff(offsets)[:, None], len(budgets), axis=1)
    for budget_index, budget in enumerate(budgets):
        for row in np.flatnonzero(totals > budget):
            indices_within_budget = np.flatnonzero(
                counts[offsets[row] : offsets[row + 1]] <= budget
            )
            max_chars[row, budget_index] = indices_within_budget.max(initial=-1) + 1

    fit_chars = to_list_array(
        np.arange(len(texts) + 1) * len(budgets), max_chars.ravel()
    )
    fields = {"n_tokens": totals, "fit_chars": fit_chars}
    if keep:
        fields["prefix_counts"] = to_list_array(offsets, counts)
    return pa.record_batch(fields).to_struct_array()
