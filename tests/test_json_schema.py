"""Tests that validation against schemas supplied at runtime conforms to JSON Schema 2020-12."""

import json
import re
from datetime import datetime

import pytest

from platesift.functions.schema_document import SchemaError
from platesift.operators.validation import check_fields, load_schema
from platesift.plans.feeds import (
    validate_with_any_schema,
    validate_with_supplied_schemas,
)
from tests.support import connect_duckdb, create_feed_df

SELF_REF = {"$ref": "#/properties/v"}

# Each case is (schema, valid JSON instances, invalid JSON instances).
CASES = {
    "types": ({"type": ["integer", "null"]}, "7 7.0 1e2 null", '7.5 "7" true [] {}'),
    "booleans": ({"properties": {"a": True, "b": False}}, '{"a":1} 5', '{"b":null}'),
    "bounds": (
        {"exclusiveMinimum": 0.1, "maximum": 2**53},
        f'0.11 {2**53} "x"',
        f"0.1 {2**53 + 1}",
    ),
    "open bound": ({"minimum": -1, "exclusiveMaximum": 1e50}, "-1 1e49", "-1.01 1e50"),
    "multipleOf": ({"multipleOf": 0.01}, "0.07 19.99 -3 0", "0.071"),
    "whole multiples": (
        {"multipleOf": 1},
        "1e25 1e50",
        "1e-25 1e-50 1.00000000000000000000001",
    ),
    "nested numbers": ({"const": [10000000, 1e-7]}, "[1e7,0.0000001]", "[1e7,1e-8]"),
    "lengths": ({"minLength": 2, "maxLength": 2.0}, '"😀😀" 1', '"😀" "abc"'),
    "pattern": ({"pattern": r"^(?P<a>\w)+'$"}, '"é\'" 5', '"é" "-\'"'),
    "enum": (
        {"enum": [1, 2.5, "a", None, {"x": [10], "y": 0}]},
        '1.0 25e-1 "\\u0061" null {"y":0.0,"x":[1e1]}',
        'true "1" 2 {"x":[10]}',
    ),
    "const": ({"const": False}, "false", '0 "false" null'),
    "sizes": (
        {"minItems": 1, "maxProperties": 1},
        '[0] {} {"a":1,"a":2}',
        '[] {"a":1,"b":2}',
    ),
    "uniqueItems": (
        {"uniqueItems": True},
        '[] [1,true,"1",[1]] [null,0]',
        '[1,1.0] [null,null] [{"a":1,"b":2},{"b":2,"a":1}] [10000000,1e7] [[1e7],[10000000]]',
    ),
    "items": (
        {"prefixItems": [{"type": "string"}], "items": {"type": "integer"}},
        '[] ["a"] ["a",1,2]',
        '[1] ["a",1,null]',
    ),
    "contains": (
        {"contains": {"minimum": 5}, "maxContains": 2},
        "[1,5] [5,6] 3",
        "[] [1] [5,6,7]",
    ),
    "other members": (
        {
            "properties": {"a": {}},
            "patternProperties": {"^x-": {"type": "string"}},
            "additionalProperties": {"type": "null"},
        },
        '{"a":1,"x-y":"s","z":null}',
        '{"x-y":null} {"z":1}',
    ),
    "propertyNames": ({"propertyNames": {"maxLength": 2}}, '{"12":1} {}', '{"abc":1}'),
    "dependents": (
        {
            "dependentRequired": {"a": ["b"]},
            "dependentSchemas": {"c": {"maxProperties": 1}},
        },
        '{"a":1,"b":null} {"b":1} {"c":1}',
        '{"a":null} {"c":1,"b":1}',
    ),
    "combinators": (
        {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}], "not": {"const": 4}},
        "2 3 9",
        '4 5 6 "x"',
    ),
    "anyOf and allOf": (
        {"allOf": [{"type": "integer"}, {"anyOf": [{"maximum": 0}, {"minimum": 9}]}]},
        "0 9",
        "5 9.5",
    ),
    "conditions": (
        {"if": {"type": "string"}, "then": {"minLength": 2}, "else": {"minimum": 2}},
        '"ab" 2 null',
        '"a" 1',
    ),
    "unevaluatedProperties": (
        {
            "anyOf": [
                {"properties": {"a": {"const": 1}}},
                {"properties": {"b": {"const": 1}}},
            ],
            "unevaluatedProperties": False,
        },
        '{"a":1} {"a":1,"b":1}',
        '{"a":1,"b":2} {"c":1}',
    ),
    "unevaluatedItems": (
        {
            "allOf": [{"prefixItems": [{}]}],
            "contains": {"const": 0},
            "unevaluatedItems": False,
        },
        "[0] [5,0,0]",
        "[5,0,6]",
    ),
    "pointers, anchors and ids": (
        {
            "$defs": {
                "a/b": {"minimum": 1},
                "c": {"$anchor": "small", "maximum": 5},
                "d": {
                    "$id": "whole.json",
                    "$ref": "#/$defs/e",
                    "$defs": {"e": {"type": "integer"}},
                },
            },
            "allOf": [
                {"$ref": "#/properties/v/$defs/a~1b"},
                {"$ref": "#small"},
                {"$ref": "whole.json"},
            ],
        },
        "1 5",
        "0 6 2.5",
    ),
    "recursion": (
        {
            "anyOf": [
                {"type": "integer"},
                {"type": "array", "items": SELF_REF},
                {
                    "type": "object",
                    "properties": {"l": SELF_REF, "r": SELF_REF},
                    "required": ["l"],
                },
            ]
        },
        f'1 [] [1,[2,{{"l":[3],"x":"y"}}],[]] {"[" * 200}1{"]" * 200}',
        f'"a" [1,[2,{{"r":3}}]] [[1],[2,null]] {{"l":1,"r":[0.5]}} {"[" * 200}"a"{"]" * 200}',
    ),
}


OLDER_DRAFT_CASES = {
    "dependencies": (
        {"dependencies": {"a": ["b"], "c": {"maxProperties": 1}}},
        '{"a":1,"b":null} {"c":1}',
        '{"a":null} {"c":1,"b":1}',
    ),
    "listed items": (
        {
            "items": [{"type": "string"}],
            "additionalItems": {"$ref": "#/properties/v/items/0"},
        },
        '[] ["a","b"] 7',
        '[1] ["a",1]',
    ),
    "ignored keywords": (
        {
            "items": {"type": "integer"},
            "additionalItems": False,
            "prefixItems": [False],
        },
        "[1,2]",
        '["a"]',
    ),
}


def assert_validation_results(spark, schema, valid, invalid, **root_keywords):
    document = load_schema(
        spark, json.dumps({"properties": {"v": schema}, **root_keywords})
    )
    expected = {
        f'{{"v":{text}}}': text in valid.split()
        for text in f"{valid} {invalid}".split()
    }
    validated_df = check_fields(create_feed_df(spark, *expected), document)
    assert {
        row.line: not row.failed_fields for row in validated_df.collect()
    } == expected


@pytest.mark.parametrize("name", CASES)
def test_keywords(spark, name):
    assert_validation_results(spark, *CASES[name])


@pytest.mark.parametrize("name", OLDER_DRAFT_CASES)
def test_draft_07_keywords(spark, name):
    draft = {"$schema": "http://json-schema.org/draft-07/schema#"}
    assert_validation_results(spark, *OLDER_DRAFT_CASES[name], **draft)


@pytest.mark.parametrize("keyword, depth", [("allOf", 0), ("prefixItems", 25)])
def test_repeated_refs_do_not_expand_exponentially(spark, keyword, depth):
    definitions = {
        f"d{n}": {keyword: [{"$ref": f"#/$defs/d{n + 1}"}] * 2} for n in range(25)
    }
    root_keywords = {"$defs": {**definitions, "d25": {"minimum": 5}}}
    valid, invalid = ("[" * depth + number + "]" * depth for number in "54")
    assert_validation_results(
        spark, {"$ref": "#/$defs/d0"}, valid, invalid, **root_keywords
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "[]",
        '{"minimum": NaN}',
        '{"minimum": true}',
        '{"type": "float"}',
        '{"type": []}',
        '{"required": ["a", "a"]}',
        '{"properties": {"a": {"minLength": 1.5}}}',
        '{"properties": {"a": 1}}',
        '{"title": 5}',
        '{"pattern": "("}',
        '{"$ref": "#/$defs/missing"}',
        '{"$ref": "https://example.com/other.json"}',
        '{"allOf": [{"$ref": "#"}]}',
        '{"$dynamicRef": "#node"}',
    ],
)
def test_rejects_invalid_or_unsupported_schemas(spark, text):
    with pytest.raises(SchemaError):
        load_schema(spark, text)


@pytest.mark.parametrize(
    "inner", [{"maxLength": 1}, {"additionalProperties": {}}, {"x-note": 1}]
)
def test_basic_only_rejects_non_basic_keywords(spark, inner):
    text = json.dumps({"properties": {"enum": inner}})
    load_schema(spark, text)
    with pytest.raises(SchemaError):
        load_schema(spark, text, basic_only=True)


def matches_schema(value, schema):
    """Validate a Python value against a schema's basic keywords and ``enum``."""
    if isinstance(schema, bool):
        return schema
    type_map = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    json_type = type_map.get(type(value), "number")
    value_types = (
        {json_type, "integer"}
        if json_type == "number" and value == int(value)
        else {json_type}
    )
    allowed_types = schema.get("type", json_type)
    checks = [
        value_types
        & set([allowed_types] if isinstance(allowed_types, str) else allowed_types)
    ]
    checks.append(value in schema.get("enum", [value]))
    if json_type == "number":
        checks.append(
            schema.get("minimum", value) <= value <= schema.get("maximum", value)
        )
        checks.append(value > schema.get("exclusiveMinimum", float("-inf")))
    if json_type == "string":
        checks.append(len(value) >= schema.get("minLength", 0))
    if json_type == "object":
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        checks += [name in value for name in schema.get("required", [])]
        checks += [
            matches_schema(member, properties.get(name, additional))
            for name, member in value.items()
        ]
    return all(checks)


def is_valid_line(line, schema):
    try:
        record = json.loads(line, parse_constant=int)
        timestamp_match = re.fullmatch(
            r"(\d{4})-(\d\d?)-(\d\d?)T(\d\d?):(\d\d?):(\d\d?)\.\d{1,6}Z",
            record["publishedAt"],
            re.ASCII | re.IGNORECASE,
        )
        datetime(*map(int, timestamp_match.groups()))
    except (AttributeError, KeyError, TypeError, ValueError):
        return False
    return matches_schema(record, schema)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize(
    "job, left_out",
    [
        (validate_with_supplied_schemas, {"unreadable", "invalid", "with_enum"}),
        (validate_with_any_schema, {"unreadable", "invalid"}),
    ],
)
def test_jobs_match_python_reference_validator(
    spark, request, caplog, tight_limits, tables, job, left_out
):
    warehouse_dir = request.getfixturevalue(tables)
    pairs = (
        connect_duckdb(warehouse_dir)
        .sql("SELECT * EXCLUDE run_id FROM review_schemas, review_lines")
        .fetchall()
    )
    result_df = job(spark, warehouse_dir)
    for name in left_out & {pair[0] for pair in pairs}:
        assert f"schema {name} is left out" in caplog.text
    expected = [
        (name, line_id, is_valid_line(line, json.loads(schema_json)))
        for name, schema_json, line_id, line in pairs
        if name not in left_out
    ]
    rows = result_df.collect()
    assert sorted(row[:3] for row in rows if row.line_id is not None) == sorted(
        expected
    )
    if job is validate_with_any_schema:
        rejected = {
            row.schema_name for row in rows if row.line_id is None and row.schema_error
        }
        assert rejected == left_out & {pair[0] for pair in pairs}
    else:
        assert len(rows) == len(expected)
