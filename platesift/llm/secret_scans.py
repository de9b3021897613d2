"""Scan all file versions for secrets using Spark SQL, deduplicating by content.

A blob is file content identified by its SHA-256 hash. The ledger records the rule versions applied
to each blob and their findings. Scans are incremental: only new (blob, rule version) pairs are run.
"""

from __future__ import annotations

import codecs
import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platesift.llm.cluster import is_broadcastable, stored, sanitize_text
from platesift.llm.sieve import flag_join_candidates, sparse_join
from platesift.runtime import new_workspace
from platesift.sources import files

REDACTION = "[REDACTED]"

_FINDING_TYPE = "struct<start long, end long, rule string>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings array<{_FINDING_TYPE}>"


@dataclass(frozen=True)
class Rule:
    """A Java regex whose leftmost non-overlapping matches are secrets of one ``kind``.

    The pattern must not match the empty string. A match is dropped if its capture ``group`` has
    fewer than ``min_length`` characters. ``keyword`` is a prefilter: texts without it are skipped.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier derived from all fields, so that editing a rule triggers a full rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Based on the published formats of common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        "PRIVATE KEY-----",
    ),
    Rule("github", r"\b(?:gh[opsru]_[A-Za-z0-9]{36,}|github_pat_\w{22,})", "_"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"),
    Rule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]{3,}+(?=@)", "://"),
)


class BlobLedger:
    """An append-only Parquet table at ``path``, with one complete directory added per scan.

    If no path is given, a new ledger is created in the shared directory. Secret values are never
    stored.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_workspace(spark, "blob-ledger")

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the applied ``rules`` and ``findings``."""
        scan_paths = [
            f"{self.path}/{name}" for name in files.children(self.spark, self.path)
        ]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*scan_paths)

    def scan(
        self,
        file_versions: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
        text_column: str = "text",
    ) -> int:
        """Scan the (blob, rule version) pairs not yet in the ledger and return their count."""
        rule_versions = _versions(rules)
        text = sanitize_text(text_column)
        blobs = file_versions.select(
            _content_hash(text).alias("blob"), text.alias("text")
        )
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_rules = F.array_except(rule_versions, F.coalesce("seen", F.array()))
        pending = blobs.select("blob").distinct().join(scanned, "blob", "left")
        pending = stored(
            pending.select("blob", pending_rules.alias("rules")).filter(
                "size(rules) > 0"
            )
        )
        pair_count = pending.select(F.sum(F.size("rules"))).first()[0] or 0
        if pair_count:
            if is_broadcastable(pending.select("blob")):
                blobs = blobs.join(
                    F.broadcast(pending.select("blob")), "blob", "left_semi"
                )
            else:
                blobs = (
                    flag_join_candidates(blobs, pending, "blob")
                    .filter("suspect")
                    .select("row.*")
                )
            unique_blobs = blobs.groupBy("blob").agg(F.any_value("text").alias("text"))
            entries = _scan_blobs(unique_blobs.join(pending, "blob"), rules)
            files.publish(
                self.spark, f"{self.path}/{uuid.uuid4().hex}", entries.write.parquet
            )
        return pair_count

    def findings(self, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
        """Return each ``blob`` matched by the given rule versions, with its ``secrets``."""
        rule_versions = _versions(rules)
        kinds = F.lit([rule.kind for rule in rules])
        rule_rank = (
            F.array_position(rule_versions, F.col("rule")).cast("int").alias("rank")
        )
        sorted_findings = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))

        def resolve_kind(finding: Column) -> Column:
            kind = F.element_at(kinds, finding["rank"])
            return F.struct(
                kind.alias("kind"),
                finding.start.alias("start"),
                finding.end.alias("end"),
            )

        return (
            self.entries()
            .select("blob", F.inline("findings"))
            .select("blob", "start", "end", rule_rank)
            .filter("rank > 0")
            .groupBy("blob")
            .agg(F.transform(sorted_findings, resolve_kind).alias("secrets"))
        )


def find_secrets(
    file_versions: DataFrame,
    ledger: BlobLedger | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text_column: str = "text",
    output_column: str = "secrets",
) -> DataFrame:
    """Add each row's secrets as ``(kind, start, end)`` structs, sorted by start, then rule order.

    Offsets are zero-based code point positions with exclusive ends. Rows may be any version of any
    file. Path, revision and other columns pass through, and ``output_column`` is overwritten.

    Null text is treated as empty and has no secrets. Rows with identical content are scanned once
    and share the findings. Empty input returns an empty result and leaves the ledger unchanged.
    """
    ledger = ledger or BlobLedger(file_versions.sparkSession)
    ledger.scan(file_versions, rules, text_column)
    blob_hash = _content_hash(sanitize_text(text_column)).alias("blob")
    keyed = file_versions.select(
        F.struct(file_versions.drop(output_column)["*"]).alias("row"), blob_hash
    )
    joined = sparse_join(keyed, stored(ledger.findings(rules)), "blob", "left")
    return joined.select("row.*", F.coalesce("secrets", F.array()).alias(output_column))


def redact_secrets(
    file_versions: DataFrame,
    ledger: BlobLedger | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each run of overlapping secrets with ``REDACTION`` and update ``length_column``.

    Rows without secrets are left unchanged, including those with null text.
    """
    secrets_column = f"secrets_{uuid.uuid4().hex}"
    result = find_secrets(
        file_versions,
        ledger,
        rules,
        text_column=text_column,
        output_column=secrets_column,
    )
    redacted = F.when(
        F.size(secrets_column) > 0,
        _redact_text(sanitize_text(text_column), F.col(secrets_column)),
    )
    result = result.withColumn(text_column, redacted.otherwise(F.col(text_column)))
    if length_column in file_versions.columns:
        length = F.when(F.size(secrets_column) > 0, F.length(text_column)).otherwise(
            F.col(length_column)
        )
        result = result.withColumn(length_column, length)
    return result.drop(secrets_column)


def _redact_text(text: Column, secrets: Column) -> Column:
    """Redact a text with at least one secret, in time linear in text length and secret count.

    With starts and ends sorted independently, each gap between secrets runs from an end to the next
    start. Gaps are sliced from the UTF-32 encoding, whose fixed width allows constant-time
    indexing. The decoder strips one leading U+FEFF, so a BOM is prepended to each slice.
    """
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(secrets.end), 0).alias("low"),
        F.array_append(secrets.start, F.length(text)).alias("high"),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap.low < gap.high) | i.isin(0, F.size(secrets))
    )

    def build_redacted_text(utf32_bytes: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            gap_bytes = F.substr(utf32_bytes, 4 * gap.low + 1, 4 * (gap.high - gap.low))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        return F.array_join(F.transform(retained_gaps, decode_gap), REDACTION)

    return F.transform(F.array(F.encode(text, "UTF-32")), build_redacted_text)[0]


def _versions(rules: Sequence[Rule]) -> Column:
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each kind only once")
    return F.lit([rule.version for rule in rules])


def _content_hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan ``(blob, text, rules)`` rows and return their ledger entries.

    Spark does not return match offsets, so they are computed as a running sum of the match lengths
    and the lengths of the gaps obtained by splitting on the same pattern.
    """
    text = F.col("text")

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    def apply_rule(rule: Rule) -> Column:
        def measure_matches(captures: Column) -> Column:
            return F.when(
                F.size(captures) > 0,
                F.arrays_zip(
                    get_lengths(F.split(text, rule.pattern, -1)).alias("gap"),
                    get_lengths(
                        F.regexp_extract_all(text, F.lit(rule.pattern), 0)
                    ).alias("length"),
                    F.transform(
                        captures, lambda v: F.length(v) >= rule.min_length
                    ).alias("passes"),
                ),
            )

        should_scan = F.array_contains("rules", rule.version) & text.contains(
            rule.keyword
        )
        captures = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        matches = F.when(
            should_scan, F.transform(F.array(captures), measure_matches)[0]
        )
        return F.struct(F.lit(rule.version).alias("rule"), matches.alias("matches"))

    rule_matches = F.filter(
        F.array(*map(apply_rule, rules)), lambda result: result.matches.isNotNull()
    )
    match_window = Window.partitionBy("blob", "rule").orderBy("number")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(match_window)
    finding = F.struct(
        (F.col("end") - F.col("match.length")).alias("start"), "end", "rule"
    )
    return (
        blobs.select("blob", "rules", F.inline_outer(rule_matches))
        .select(
            "blob",
            "rules",
            "rule",
            F.posexplode_outer("matches").alias("number", "match"),
        )
        .withColumn("end", end)
        .groupBy("blob", "rules")
        .agg(F.collect_list(F.when(F.col("match.passes"), finding)).alias("findings"))
    )
