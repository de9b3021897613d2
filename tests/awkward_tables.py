"""Test data for a small warehouse that covers many edge cases.

All reviews, offensive words and malformed lines here are synthetic.
"""

import json
import random

from platesift.schemas import REVIEW_SCHEMA
from tests.support import feed_line, utc

_STORED_WORDS = [
    (1, ["egg", "bad egg", "gronx", "dumpling"]),
    (2, ["dump", "zo$$", "GRONX", "écrôzz"]),
    (4, ["sad soup", "#yuk", "жмырк", "gr*zk", "soup", "unused"]),
]
_WORD_LINES = [
    (7, ["", "\u3000blarp\t", "gronx"]),
    (9, [" \t", "fine day\xa0", "\x1fΓΚΡΟΥΦ"]),
    (10, ["\ufeffodd", "k.r.z"]),
]
_RUNS = [
    (1, utc(2022, 6, 1, 22, 1, 1)),
    (2, utc(2023, 3, 31, 23, 59, 59, 999_999)),
    (3, utc(2023, 6, 1)),
    (4, utc(2023, 12, 31, 12)),
    (7, utc(2024, 2, 29, 0, 0, 0, 500_000)),
    (9, utc(2024, 4, 1)),
    (10, utc(2024, 4, 1)),
    (11, utc(2024, 5, 1)),
]
_TOKENS = (
    "the the fine day tasty bad egg Eggs gronx GRONXY gr0nx gr0nk gr0nks regronx Dumplings dump"
    " zo$$head zo$$ ÉCRÔZZER sad soup a#yuk#yuk ЖМЫРКИ gr*zk ***** ********* blarp² γκρουφ k.r.z"
    ' 𝐀gronx 😀gronx gronx\u0301 "quoted" back\\slash ΟΔΟΣ'
).split()
_SEPARATORS = [" "] * 8 + ["  ", "\t", "\n", "\r\n", "\xa0", "\u2028", ", ", "-"]
_TIMESTAMPS = [
    "2023-04-01T00:00:00.0Z",
    "2023-4-1t0:0:0.000000z",
    "2023-03-31T23:59:59.999999Z",
    "2023-03-01T00:00:00.000Z",
    "2023-02-28T23:59:59.999Z",
    "2023-04-01T01:00:00.0Z",
    "2023-04-01T02:00:00.000001Z",
    "2023-04-02T00:00:00.00Z",
    "2023-10-05T05:05:05.5Z",
    "2023-10-05T05:05:05.55Z",
    "2023-9-5T5:5:5.5Z",
    "2024-04-01T05:00:00.000Z",
    "2024-04-02T12:00:00.000Z",
    "2021-01-31T23:30:00.000Z",
    "1969-12-31T23:30:00.000Z",
    "1970-01-01T00:00:00.000Z",
    "1582-10-10T00:00:00.0Z",
]
_RATINGS = [1.0, 1.005, 2.0, 2.5, 3.0, 3.0000000000000004, 7.1, 8.345, 10.0]

# Each replacement turns a valid line into either an equivalent representation or a corrupt line.
_JSON_REPLACEMENTS = [
    *[("", "")] * 20,
    ('"text"', '"t\\u0065xt"'),
    ('"rating"', '"rating": 0, "rating"'),
    (', "reviewId"', '.0, "reviewId"'),
    ("{", " \t{"),
    ('"rating"', '"Rating"'),
    ('"rating"', '"visit": {"guests": 0}, "rating"'),
    ('"rating"', '"tags": [1, null], "flag": true, "rating"'),
    ("}", ', "rating": "07.50"}'),
    ("}", ', "rating": null}'),
    ("}", ', "rating": NaN}'),
    ("}", ', "rating": 10.01, "text": ""}'),
    ("}", ', "reviewId": "3"}'),
    ("}", ', "reviewId": -1.5}'),
    ("}", ', "reviewId": 9223372036854775808}'),
    ("}", ', "reviewId": 777, "text": 5}'),
    ("}", ', "publishedAt": "2024-02-29"}'),
    ("}", ', "publishedAt": "2023-02-29T00:00:00.0Z"}'),
    ("}", ', "publishedAt": "2023-12-31T23:00:00-05:30"}'),
    ("}", "} x"),
    ("}", ",}"),
    ("}", ""),
    ("{", "\ufeff{"),
]


def build_edge_case_rows():
    """Return the test rows for each table, keyed by table name."""
    rng = random.Random(7)

    def make_review():
        if rng.random() < 1 / 3:
            key = (1, 1)
        else:
            key = (rng.choice([1, 1, 1, 2, 3, 2**63 - 1]), rng.randint(2, 70))
        words = rng.choices(_TOKENS, k=rng.choice([1, 2, 5, 9]))
        words += ["ok"] * rng.choice([0, 0, 30])
        text = "".join(word + rng.choice(_SEPARATORS) for word in words)
        published_at = rng.choice(_TIMESTAMPS)
        if rng.random() < 0.3:
            return (
                *key,
                rng.choice([" ", "*****", "bad egg gr0nx"]),
                2.0,
                published_at,
            )
        return (*key, text, rng.choice(_RATINGS), published_at)

    stored_rows = [make_review() for _ in range(360)]
    stored_rows[::9] = [(*row[:3], None, row[4]) for row in stored_rows[::9]]
    stored_rows += [
        (4, 2**53 + 1, "only unrated", None, "0001-01-01T00:00:00.0Z"),
        (5, 1, "gronx " * 29 + "ok " * 170 + "ok", 9.0, "9999-12-31T23:59:59.999999Z"),
        (5, 2, "z" * 70_000, 4.0, _TIMESTAMPS[0]),
    ]
    lines = [
        feed_line(*make_review()).replace(*rng.choice(_JSON_REPLACEMENTS), 1)
        for _ in range(240)
    ]
    lines += [
        "",
        "  ",
        "null",
        "{}",
        "[]",
        feed_line(6, 2**63 - 1, "new place", 5, _TIMESTAMPS[8]),
    ]
    lines[0] = "\ufeff" + lines[-1]

    reviews = _assign_ids_and_runs(stored_rows, runs=[1, 2, 4, 5])
    keys = [(None, 1), *(row[:2] for row in stored_rows[:60]), (1, None), (99, 1)]
    return {
        "reviews": [(row_id, *row, run_id) for row_id, run_id, row in reviews],
        "review_lines": _assign_ids_and_runs(lines, runs=[7, 9, 11]),
        "inappropriate_words": [
            (word_id, word, run_id)
            for word_id, run_id, word in _flatten_with_ids(_STORED_WORDS)
        ],
        "word_lines": _flatten_with_ids(_WORD_LINES),
        "feed_runs": _RUNS,
        "review_schemas": _build_schemas(),
        "review_verdicts": [
            (
                rng.choice(reviews[:60])[0] + rng.choice([0, 0, 0, 1]),
                rng.choice([True, False, None]),
                rng.choice([None, utc(2023, 10, 31, 23), utc(2023, 11, 1)]),
            )
            for _ in range(200)
        ],
        "review_lookups": [
            (
                lookup_id,
                *rng.choice(keys),
                rng.choice([None, *(started_at for _, started_at in _RUNS)]),
            )
            for lookup_id in range(200)
        ],
        "erasure_requests": [
            (i, *key) for i, key in enumerate([*keys[::9], (4, 2**53 + 1)] * 2)
        ],
    }


def _assign_ids_and_runs(rows, runs):
    """Assign non-consecutive IDs, distribute rows evenly across runs, and reverse their order."""
    rows_with_ids = [
        (3 * i + 5, runs[i * len(runs) // len(rows)], row) for i, row in enumerate(rows)
    ]
    return rows_with_ids[::-1]


def _flatten_with_ids(items_by_run):
    flattened = [(run_id, item) for run_id, items in items_by_run for item in items]
    return [(2 * i + 1, run_id, item) for i, (run_id, item) in enumerate(flattened)][
        ::-1
    ]


def _build_schemas():
    visit_schema = {
        "type": "object",
        "required": ["guests"],
        "properties": {"guests": {"minimum": 1}},
    }
    return [
        ("standard", json.dumps(REVIEW_SCHEMA)),
        ("anything", "true"),
        ("nothing", '{"type": ["array", "null"]}'),
        (
            "a/b=c",
            json.dumps(
                {"properties": {"visit": visit_schema, "reviewId": {"type": "integer"}}}
            ),
        ),
        ("with_enum", '{"properties": {"rating": {"enum": [1, 2.5]}}}'),
        ("unreadable", '{"type": '),
        ("invalid", '{"minLength": -1}'),
    ]
