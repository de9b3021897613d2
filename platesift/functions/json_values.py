"""Strict JSON parsing and predicates on the parsed values.

Spark's JSON readers coerce types, skip blank lines and ignore trailing text, so lines are parsed
into variants instead. The variant parser treats a line as malformed if it exceeds any of three
limits: 1,000 levels of nesting, 50,000 characters in a key, or 1,000 digits in a number of 1e38 or
more.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from platesift.functions.json_numbers import DECIMAL_DIGITS, normalize_numbers_sql

# JSON Schema types. Every integer is also a number, so integers are checked first.
TYPE_NAMES = ("string", "integer", "number", "boolean", "null", "array", "object")

# The variant parser stops after the first complete value, so each line is wrapped in an array. The
# line is a single value if and only if this sentinel, which producers cannot guess, comes second.
_END_SENTINEL = uuid.uuid4().hex


def parse_line(line_col: str) -> Column:
    """Parse a column of JSON lines into variants for :func:`object_fields`.

    A duplicate key keeps its last value if ``spark.sql.variant.allowDuplicateKeys`` is enabled.
    """
    suffix = F.lit(f',{{"{_END_SENTINEL}":0}}]')
    return F.try_parse_json(
        F.concat(F.lit("["), F.expr(normalize_numbers_sql(line_col)), suffix)
    )


def object_fields(parsed: Column) -> Column:
    """Return a parsed line as ``map<string, variant>``, or null unless it is a single object."""
    return F.when(
        F.try_variant_get(parsed, f"$[1].{_END_SENTINEL}", "variant").isNotNull(),
        F.try_variant_get(parsed, "$[0]", "map<string, variant>"),
    )


@dataclass(frozen=True)
class JsonValue:
    """SQL expressions for accessing and checking a single JSON value.

    Attributes:
        variant: The value itself; SQL null if it is missing, but not if it is a JSON null.
        is_scalar: Whether the value is neither an object nor an array.
        spark_type: A scalar's Spark type name. Do not evaluate it for non-scalars: Spark would
            infer the full nested schema, and a deeply nested line would overflow the stack.
        bigint: An integer's value, if it fits in a bigint.
        number: A number's value as a double.
        string: A string's content.
        members: An object's values by key; null for other types.
        items: An array's elements; null for other types.
    """

    variant: str
    is_scalar: str
    spark_type: str
    bigint: str
    number: str
    string: str
    members: str
    items: str

    @classmethod
    def of(cls, variant: str) -> JsonValue:
        members = _read(variant, "map<string, variant>")
        items = _read(variant, "array<variant>")
        return cls(
            variant,
            is_scalar=f"{members} IS NULL AND {items} IS NULL",
            spark_type=f"schema_of_variant({variant})",
            bigint=_read(variant, "bigint"),
            number=_read(variant, "double"),
            string=_read(variant, "string"),
            members=members,
            items=items,
        )

    def has_type(self, json_type: str) -> str:
        """Build a predicate for a JSON Schema type. 7, 7.0 and 70e-1 all count as integers."""
        if json_type in ("object", "array"):
            return f"isnotnull({self.members if json_type == 'object' else self.items})"
        spark_type = self.spark_type
        is_decimal = f"startswith({spark_type}, 'DECIMAL')"
        predicates = {
            "string": f"{spark_type} = 'STRING'",
            "integer": f"{spark_type} = 'BIGINT' OR {is_decimal} AND endswith({spark_type}, ',0)')"
            f" OR {spark_type} = 'DOUBLE' AND rint({self.number}) = {self.number}",
            "number": f"{spark_type} IN ('BIGINT', 'DOUBLE') OR {is_decimal}",
            "boolean": f"{spark_type} = 'BOOLEAN'",
            "null": f"{spark_type} = 'VOID'",
        }
        return f"if({self.is_scalar}, {predicates[json_type]}, false)"

    def type_name(self) -> str:
        """Build SQL for the value's narrowest JSON Schema type."""
        branches = " ".join(
            f"WHEN {self.has_type(name)} THEN '{name}'" for name in TYPE_NAMES
        )
        return f"CASE {branches} END"

    def canonical(self) -> str:
        """Build SQL for canonical JSON text, with normalized key order, escapes and numbers."""
        integer_text = (
            f"CASE WHEN {self.has_type('integer')} THEN string({self._decimal(0)}) END"
        )
        return f"coalesce({integer_text}, to_json(parse_json(to_json({self.variant}))))"

    def compare(self, operator: str, bound: Decimal | int) -> str:
        """Build SQL comparing the number with a bound as doubles, using decimals to break ties."""
        double_bound = f"double('{bound}')"
        approx = f"{self.number} {operator} {double_bound}"
        scale = DECIMAL_DIGITS - 1 - max(Decimal(bound).adjusted(), 0)
        if scale < 0:
            return approx
        exact = f"{self._decimal(scale)} {operator} CAST('{bound}' AS {_decimal_type(scale)})"
        return (
            f"if({self.number} = {double_bound}, coalesce({exact}, {approx}), {approx})"
        )

    def is_multiple(self, divisor: Decimal | int) -> str:
        """Build a divisibility predicate using decimals, so 0.07 is a multiple of 0.01."""
        scale = len(f"{Decimal(divisor):f}".partition(".")[2].rstrip("0"))
        approx = f"try_mod({self.number}, double('{divisor}')) = 0"
        if scale > DECIMAL_DIGITS:
            return f"coalesce({approx}, false)"
        value_scale = f"try_cast(regexp_extract({self.spark_type}, ',([0-9]+)') AS int)"
        exceeds_scale = f"{value_scale} > {scale} OR {self._decimal(scale)} = 0 AND {self.number} != 0"
        decimal_divisor = f"try_cast('{divisor}' AS {_decimal_type(scale)})"
        exact = f"try_mod({self._decimal(scale)}, {decimal_divisor}) = 0"
        return f"if({exceeds_scale}, false, coalesce({exact}, {approx}, false))"

    def _decimal(self, scale: int) -> str:
        return _read(self.variant, _decimal_type(scale))


def _read(variant: str, spark_type: str) -> str:
    return f"try_variant_get({variant}, '$', '{spark_type}')"


def _decimal_type(scale: int) -> str:
    return f"decimal({DECIMAL_DIGITS}, {scale})"
