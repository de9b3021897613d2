"""Feed lines are accepted, rejected and repaired for the expected reasons.

The invalid lines are synthetic test data.
"""

import json

import pytest

from platesift.functions.schema_document import SchemaDocument
from platesift.operators.feed_audit import profile_fields, repair_rejected
from platesift.operators.validation import check_fields, check_reviews, checked_once
from platesift.schemas import AGGREGATE_SCHEMA
from tests.support import feed_line, create_feed_df, collect_rows


def line(**overrides):
    """Build a feed line from valid defaults and raw JSON field overrides; None omits a field."""
    fields = {
        "restaurantId": "7",
        "reviewId": "3",
        "text": '"fine"',
        "rating": "6.5",
        "publishedAt": '"2021-03-04T05:06:07.000Z"',
        **overrides,
    }
    return (
        "{"
        + ",".join(f'"{name}":{value}' for name, value in fields.items() if value)
        + "}"
    )


def line_published_at(timestamp):
    return line(publishedAt=json.dumps(timestamp))


VALIDATION_CASES = {
    "": [
        line(),
        f" \t{line()}\t ",
        line(restaurantId="7.0", reviewId="1e2"),
        line(restaurantId="100.00", reviewId="1120E-1"),
        line(reviewId="9223372036854775807"),
        line(reviewId="9.223372036854775807e18"),
        line(rating="1"),
        line(rating="10.0e0"),
        line(rating="5." + "0" * 1_100),
        line(rating="0." + "0" * 50 + "7e51", reviewId="1" + "0" * 50 + "e-50"),
        line(text='" "'),
        line(text='"\\u0000"'),
        line(rating='0,"rating":5'),
        line().replace("text", "t\\u0065xt"),
        line_published_at("2021-3-4t5:6:7.5z"),
        line_published_at("2024-02-29T23:59:59.123456Z"),
        line_published_at("0001-01-01T00:00:00.0Z"),
    ],
    "malformed": [
        *(
            "",
            " ",
            "null",
            "7",
            '"text"',
            f"[{line()}]",
            "\ufeff" + line(),
            "\x0c" + line(),
        ),
        *(
            line() + suffix
            for suffix in (" x", "}", ",", "]", ',"end"]', " // note", line())
        ),
        line()[:-1],
        line()[:-1] + ",}",
        line().replace('"', "'"),
        *(
            line(rating=number)
            for number in ("NaN", "Infinity", "07", "+7", "7.", ".5")
        ),
        *(
            line(rating=number)
            for number in ("07e0", "7.e0", "7e", "7e0e0", "7e0.0", "--7e0")
        ),
        line(deep="[" * 1_100 + "]" * 1_100),
        line(**{"k" * 60_000: "1"}),
        line(rating="9" * 1_100),
        line(text='"a\tb"'),
        line(text='"\\x41"'),
        "[" * 100_000,
    ],
    "missing_field": ["{}", line(rating=None)],
    "extra_field": [line(extra="null"), line(deep="[" * 900 + "]" * 900)],
    "missing_field,extra_field": [line(rating=None, Rating="5")],
    "wrong_type": [
        *(line(restaurantId=value) for value in ("7.5", '"7"', "true", "null", "[7]")),
        *(line(rating=value) for value in ('"6"', "null", "false", '{"food":6}')),
        *(
            line(reviewId=value)
            for value in ("45035996273704965e-1", "1.0000000000000000001e0")
        ),
        *(line(reviewId=value) for value in ("1." + "0" * 60 + "1", "1e-30")),
        line(text="5"),
        line(text='{"a":' * 900 + "1" + "}" * 900),
        line(publishedAt="1709251200"),
    ],
    "out_of_range": [
        *(
            line(reviewId=value)
            for value in ("0", "-0.0", "9223372036854775808", "1e19", "1e400")
        ),
        line(reviewId="9.223372036854775808e18"),
        line(reviewId="9" * 60),
        *(
            line(rating=value)
            for value in ("1.00000000000000000001e1", "10." + "0" * 60 + "1")
        ),
        line(reviewId="1e99999999"),
        *(
            line(rating=value)
            for value in ("0.99", "10.01", "10.00000000000000000001", "-1e400")
        ),
    ],
    "wrong_type,out_of_range": [line(reviewId="-1.5")],
    "empty_text": [line(text='""')],
    "bad_timestamp": [
        line_published_at(timestamp)
        for timestamp in (
            "",
            "2021-03-04",
            "2021-03-04T05:06:07Z",
            "2021-03-04T05:06:07.0000000Z",
            "2021-03-04T05:06:07.0+00:00",
            "2021-03-04 05:06:07.0Z",
            "2021-03-04T05:06:07.0Z\n",
            "2021-02-30T05:06:07.0Z",
            "2021-03-04T24:00:00.0Z",
            "2016-12-31T23:59:60.0Z",
            "0000-03-04T05:06:07.0Z",
            "２021-03-04T05:06:07.0Z",
        )
    ],
}


@pytest.mark.parametrize("reasons", VALIDATION_CASES)
def test_reports_expected_rejection_reasons(spark, reasons):
    for row in (
        check_reviews(create_feed_df(spark, *VALIDATION_CASES[reasons]))
        .drop("fields")
        .collect()
    ):
        assert (",".join(row.reasons), row.is_valid) == (
            reasons,
            not reasons,
        ), row.line[:200]


def test_deeply_nested_json_does_not_overflow_the_stack(spark):
    nested_values = ['{"a":' * 995 + "1" + "}" * 995, "[" * 995 + "]" * 995]
    feed_df = create_feed_df(
        spark, *(line(text=value, reviewId=value) for value in nested_values * 20)
    )
    assert {tuple(row.reasons) for row in repair_rejected(feed_df).collect()} == {
        ("wrong_type",)
    }
    profile = profile_fields(feed_df).filter("field_name = 'text'").collect()
    assert {row.json_type for row in profile} == {"object", "array"}
    schema = SchemaDocument.of(
        {"additionalProperties": {"minimum": 0, "not": {"const": 0}}}
    )
    assert not any(row.failed_fields for row in check_fields(feed_df, schema).collect())


def test_values_are_parsed_losslessly(spark):
    raw_line = line(
        restaurantId="9007199254740993",
        reviewId="9007199254740995e0",
        text='" \\"a\\"\\n\\ud83d\\ude00 "',
        rating="7.1",
        publishedAt='"2021-3-4t5:6:7.5z"',
    )
    row = check_reviews(create_feed_df(spark, raw_line)).drop("fields").first()
    assert (row.restaurant_id, row.review_id) == (2**53 + 1, 2**53 + 3)
    assert (row.text, row.rating, row.published_at) == (
        ' "a"\n😀 ',
        7.1,
        "2021-3-4t5:6:7.5z",
    )


def test_numbers_inside_strings_are_not_normalized(spark):
    text = '7e0 \\" 1.50E+1 ' * 20_000 + "\\"
    raw_line = line(text=json.dumps(text), rating="71e-1")
    row = check_reviews(create_feed_df(spark, raw_line)).drop("fields").first()
    assert (row.text, row.rating) == (text, 7.1)


def test_permissive_schema_accepts_only_storable_records(spark):
    storable_lines = [
        line(rating=None),
        line(rating="null", extra="1"),
        line(reviewId="-4", rating="99"),
    ]
    storable_lines += [line(rating="1000000"), line(rating="-1e300")]
    unstorable_lines = [
        line(reviewId='"x"'),
        line(text=None),
        line(rating="1e400"),
        line_published_at("today"),
    ]
    validated_df = check_reviews(
        create_feed_df(spark, *storable_lines, *unstorable_lines), SchemaDocument.of({})
    )
    assert {
        row.line for row in validated_df.filter("is_valid").select("line").collect()
    } == set(storable_lines)


def test_repairs_only_recoverable_lines(spark):
    original_ts = "2021-03-04T05:06:07.000Z"
    expected_repairs = {
        line(extra="[1]", reviewId="9007199254740993e0"): (2**53 + 1, 6.5, original_ts),
        line(reviewId='"009.0"', rating='"10"'): (9, 10.0, original_ts),
        line_published_at("2024-02-29"): (3, 6.5, "2024-02-29T00:00:00.000000Z"),
        line_published_at("2023-03-12T02:30:00Z"): (
            3,
            6.5,
            "2023-03-12T02:30:00.000000Z",
        ),
        line_published_at("1970-01-01T00:00:00.25+14:00"): (
            3,
            6.5,
            "1969-12-31T10:00:00.250000Z",
        ),
    }
    unrecoverable_lines = [
        line() + " x",
        line(rating=None, extra="1"),
        *(
            line(rating=value)
            for value in ('"11"', '"7,5"', '"-7"', '" 7"', '"7."', '"7e0"')
        ),
        line(reviewId='"1.5"'),
        line_published_at("2023-02-29"),
        line_published_at("2021-3-4"),
        line_published_at("2021-03-04T05:06:07"),
        line_published_at("2021-03-04T05:06:07+14:01"),
        line_published_at("9999-12-31T23:00:00-02:00"),
        line_published_at("0001-01-01T00:00:00+02:00"),
    ]
    repair_results = repair_rejected(
        create_feed_df(spark, line(), *expected_repairs, *unrecoverable_lines)
    ).collect()
    valid_rows = [row for row in repair_results if row.is_valid]
    actual_repairs = {
        row.original: (row.review_id, row.rating, row.published_at)
        for row in valid_rows
    }
    assert actual_repairs == expected_repairs
    assert {row.original for row in repair_results if not row.is_valid} == set(
        unrecoverable_lines
    )


def test_aggregate_schema_validates_fields_types_and_ranges(spark):
    valid_record = {
        "restaurantId": 1,
        "reviewCount": 2,
        "averageRating": 5.5,
        "averageReviewLength": 9,
        "reviewAge": {"oldest": 3, "newest": 0, "average": 1},
    }
    expected_failures = {
        json.dumps(valid_record): [],
        json.dumps({**valid_record, "averageRating": None, "reviewCount": "2"}): [
            "reviewCount",
            "averageRating",
        ],
        json.dumps({**valid_record, "reviewAge": {"newest": -1, "average": 1}}): [
            "reviewAge.oldest",
            "reviewAge.newest",
        ],
        json.dumps({**valid_record, "reviewAge": 4, "other": 1}): ["$", "reviewAge"],
    }
    validated_df = check_fields(
        create_feed_df(spark, *expected_failures), SchemaDocument.of(AGGREGATE_SCHEMA)
    )
    assert {
        row.line: row.failed_fields for row in validated_df.collect()
    } == expected_failures


def test_cached_validation_preserves_review_text(spark):
    texts = [
        "plain",
        "text",
        "1",
        " ",
        "",
        "é😀 x" * 5_000,
        'a "quote"\n',
        "\\",
        "\\n",
        None,
        7,
    ]
    escaped_lines = [
        feed_line(1, 1, text, 5, "2024-01-01T00:00:00.0Z") for text in texts
    ]
    unicode_lines = [
        json.dumps({"é😀": 0} | json.loads(line), ensure_ascii=False)
        for line in escaped_lines
    ]
    feed_df = create_feed_df(spark, *escaped_lines, *unicode_lines, "", "{", None)
    expected = collect_rows(check_reviews(feed_df).drop("fields", "reasons"))
    with checked_once(feed_df) as validated_df:
        assert collect_rows(validated_df) == expected
