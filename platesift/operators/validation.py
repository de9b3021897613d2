"""Validate raw lines against a JSON Schema and parse the valid ones into typed columns.

Each transformation takes a DataFrame with a ``line`` column and preserves its other columns. Each
line is parsed once, there is no shuffle, and bad input data never fails the job.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.functions.instants import is_feed_timestamp
from platesift.functions.json_values import JsonValue, object_fields, parse_line
from platesift.functions.schema_checks import to_java_pattern, build_schema_checks
from platesift.functions.schema_document import SchemaDocument, SchemaError
from platesift.functions.sql_text import all_of, quote
from platesift.model import FEED_FIELDS, REVIEW_COLUMNS
from platesift.operators.columns import with_costly_column
from platesift.runtime import cached
from platesift.schemas import REVIEW_SCHEMA

STANDARD_SCHEMA = SchemaDocument.of(REVIEW_SCHEMA)

# Rejection reasons, most basic first. Rules specific to custom schemas map to OTHER_REASON.
REASONS = (
    "malformed",
    "missing_field",
    "extra_field",
    "wrong_type",
    "out_of_range",
    "empty_text",
    "bad_timestamp",
)
OTHER_REASON = "schema_rule"

_REASON_BY_KEYWORD = {
    "required": "missing_field",
    "additionalProperties": "extra_field",
    "type": "wrong_type",
    "minimum": "out_of_range",
    "maximum": "out_of_range",
    "exclusiveMinimum": "out_of_range",
    "exclusiveMaximum": "out_of_range",
    "minLength": "empty_text",
}

_ID_FIELDS = ("restaurantId", "reviewId")

# Review table constraints, enforced no matter how permissive the user's schema is.
_STORAGE_SCHEMA = SchemaDocument.of(
    {
        "required": [*_ID_FIELDS, "text", "publishedAt"],
        "properties": {
            "restaurantId": {"type": "integer"},
            "reviewId": {"type": "integer"},
            "text": {"type": "string"},
            "rating": {"type": ["number", "null"]},
            "publishedAt": {"type": "string"},
        },
    }
)


def load_schema(
    spark: SparkSession, text: str, *, basic_only: bool = False
) -> SchemaDocument:
    """Parse a JSON Schema, raising :class:`SchemaError` if it is invalid or unsupported."""
    document = SchemaDocument(text)
    if basic_only:
        document.require_basic()
    try:
        build_schema_checks(document, "fields")
    except RecursionError as error:
        raise SchemaError("the schema is nested without end") from error
    for pattern in document.patterns:
        try:
            spark.sql("SELECT regexp_like('', ?)", [to_java_pattern(pattern)]).first()
        except PySparkException as error:
            raise SchemaError(f"{pattern!r} is not a regular expression") from error
    return document


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``, a map of JSON values; null unless the line is a single strict JSON object."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = lines.withColumn("fields", parse_line("line"))
    return with_costly_column(parsed, "fields", object_fields(F.col("fields")))


def field(name: str) -> JsonValue:
    """Return a top-level field of a parsed line."""
    return JsonValue.of(f"fields[{quote(name)}]")


def check_reviews(
    lines: DataFrame, schema: SchemaDocument = STANDARD_SCHEMA
) -> DataFrame:
    """Add ``fields``, the five review columns, the rejection ``reasons``, and ``is_valid``.

    A review column is null if its field is missing or has the wrong type. Besides matching the
    schema, a valid line must satisfy the review table constraints and have ``publishedAt`` in the
    feed's timestamp format.
    """
    parsed, values = _parse_feed(lines)
    typed = parsed.withColumns(
        {
            **{FEED_FIELDS[name]: _parse_bigint(values[name]) for name in _ID_FIELDS},
            "text": F.col(values["text"].string),
            "rating": F.col(values["rating"].number),
            "published_at": F.col(values["publishedAt"].string),
        }
    )
    rules = [
        (_REASON_BY_KEYWORD.get(check.keyword, OTHER_REASON), check.passes)
        for document in (schema, _STORAGE_SCHEMA)
        for check in build_schema_checks(document, "fields", values)
    ]
    rules += [("out_of_range", _fits_bigint(name, values[name])) for name in _ID_FIELDS]
    rules.append(("out_of_range", "rating IS NULL OR abs(rating) < double('inf')"))
    rules.append(("bad_timestamp", "published_at IS NULL OR _is_feed_time"))
    rules.sort(key=lambda rule: (*REASONS, OTHER_REASON).index(rule[0]))

    checked = with_costly_column(typed, "reasons", _failed_rule_names(rules))
    is_valid = (F.size("reasons") == 0).alias("is_valid")
    return checked.select(
        *lines.columns, "fields", *REVIEW_COLUMNS, "reasons", is_valid
    )


@contextmanager
def checked_once(
    lines: DataFrame, schema: SchemaDocument = STANDARD_SCHEMA
) -> Iterator[DataFrame]:
    """Yield the lines with their review columns and ``is_valid``, cached until the block exits.

    Text without escapes appears verbatim in its line, so only its offset and length are cached.
    """
    compact = check_reviews(lines, schema).withColumns(
        {"_start": F.expr("instr(line, text)"), "_length": F.length("text")}
    )
    compact = compact.withColumn("text", F.expr("if(_start = 0, text, NULL)"))
    with cached(compact.drop("fields", "reasons")) as cached_lines:
        text = F.expr("coalesce(text, substr(line, _start, _length))")
        yield cached_lines.withColumn("text", text).drop("_start", "_length")


def get_valid_reviews(
    lines: DataFrame, schema: SchemaDocument = STANDARD_SCHEMA
) -> DataFrame:
    """Return the valid lines, with the five review columns in place of ``line``."""
    valid = check_reviews(lines, schema).filter("is_valid")
    return valid.drop("line", "fields", "reasons", "is_valid")


def check_fields(lines: DataFrame, schema: SchemaDocument) -> DataFrame:
    """Add ``failed_fields``: the dotted paths of fields that fail validation, in schema order."""
    rules = (
        (check.field, check.passes) for check in build_schema_checks(schema, "fields")
    )
    return with_costly_column(
        parse_lines(lines), "failed_fields", _failed_rule_names(rules)
    ).drop("fields")


def check_against_schemas(
    lines: DataFrame, schemas: Mapping[str, SchemaDocument]
) -> DataFrame:
    """Return one row per line and schema, with ``schema_name``, ``broken_rules`` and ``is_valid``.

    Rule names look like ``visit.guests:minimum``. Only the schema and the ``publishedAt`` format
    are checked, since nothing is written to the review table.
    """
    parsed, values = _parse_feed(lines)
    results = []
    for name, schema in schemas.items():
        checks = build_schema_checks(schema, "fields", values)
        rules = [(f"{check.field}:{check.keyword}", check.passes) for check in checks]
        rules.append(("publishedAt:format", "coalesce(_is_feed_time, false)"))
        results.append(F.struct(F.lit(name), _failed_rule_names(rules)))
    results_type = "array<struct<schema_name: string, broken_rules: array<string>>>"
    return (
        with_costly_column(parsed, "_verdicts", F.array(*results).cast(results_type))
        .select(*lines.columns, F.inline("_verdicts"))
        .withColumn("is_valid", F.size("broken_rules") == 0)
    )


def _parse_feed(lines: DataFrame) -> tuple[DataFrame, dict[str, JsonValue]]:
    """Parse lines and extract the five review fields into columns.

    Variant lookups are slow, and many rules access these same fields.
    """
    values, field_exprs = zip(*map(_extract_field, FEED_FIELDS))
    parsed = parse_lines(lines)
    for step_exprs in zip(*field_exprs):
        parsed = parsed.selectExpr("*", *step_exprs)
    values_by_name = dict(zip(FEED_FIELDS, values))
    published_at = F.col(values_by_name["publishedAt"].string)
    return (
        parsed.withColumn("_is_feed_time", is_feed_timestamp(published_at)),
        values_by_name,
    )


def _extract_field(name: str) -> tuple[JsonValue, list[str]]:
    """Return a field backed by temporary columns, and the SQL expressions that define them.

    Each expression depends on earlier ones, so they must be applied in order.
    """
    raw_value = JsonValue.of(f"_{name}")
    attrs = ("spark_type", "bigint", "number", "string")
    value = replace(
        raw_value, is_scalar="true", **{attr: f"_{name}_{attr}" for attr in attrs}
    )
    number = f"if({value.spark_type} = 'BIGINT', {value.bigint}, {raw_value.number})"
    return value, [
        f"{field(name).variant} AS {value.variant}",
        f"if({raw_value.is_scalar}, {raw_value.spark_type}, 'NESTED') AS {value.spark_type}",
        f"if({value.has_type('number')}, {raw_value.bigint}, NULL) AS {value.bigint}",
        f"if({value.has_type('number')}, {number}, NULL) AS {value.number}",
        f"if({value.has_type('string')}, {raw_value.string}, NULL) AS {value.string}",
    ]


def _failed_rule_names(rules: Iterable[tuple[str, str]]) -> Column:
    """Return the distinct names of failed rules, or only 'malformed' for an unparseable line."""
    conditions_by_name: dict[str, list[str]] = defaultdict(list)
    for name, condition in rules:
        if condition not in conditions_by_name[name]:
            conditions_by_name[name].append(condition)
    names = [
        f"if({all_of(conditions)}, '', {quote(name)})"
        for name, conditions in conditions_by_name.items()
    ]
    # The lambda excludes this projection from whole-stage codegen, which would put all rules in one
    # method too large for the JVM to compile. Regular codegen splits them into many small methods.
    malformed = "transform(array(line), unparsed -> 'malformed')"
    return F.expr(
        f"if(fields IS NULL, {malformed}, array_remove(array({', '.join(names)}), ''))"
    )


def _parse_bigint(value: JsonValue) -> Column:
    """Return an id's exact value, or null if it is not an integer or overflows a bigint."""
    return F.expr(f"CASE WHEN {value.has_type('integer')} THEN {value.bigint} END")


def _fits_bigint(name: str, value: JsonValue) -> str:
    """Build a SQL predicate that is false if a numeric id overflows a bigint."""
    is_unparsed = f"{FEED_FIELDS[name]} IS NULL AND {value.has_type('number')}"
    in_range = all_of([value.compare(">=", -(2**63)), value.compare("<", 2**63)])
    return f"if({is_unparsed}, {in_range} AND NOT {value.has_type('integer')}, true)"
