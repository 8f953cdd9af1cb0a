"""A small edge-case dataset. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reviewpulse.schemas import TableSpec
from reviewpulse.sources.datasets import INPUT_FIELDS
from tests.support import (
    LEXICON_ENTRIES,
    utc_timestamp,
    make_fact,
    to_json_lines,
    make_message,
    make_raw_review,
    make_review,
)

TEXTS = [
    None,
    "",
    " \t\u00a0",
    "@@@",
    "¡Muy BUENO, señor!",
    "don't buy: not very good :(",
    "Good but slow... but GREAT!!!!!",
    "slightly ok?? never not no bad",
    "good poor!",
    "very plain ???? kettle",
    "__good__ go.od cafe\u0301 İyi ΟΔΟΣ 好 👍",
    "awful\u2028awful\r\nlid leaks",
    "the lid leaks, the lid leaks",
    "ñ" * 2000,
    "x" * 2001,
    "good" + "#" * 3000,
]
TIMES = [
    None,
    "",
    "junk",
    "2026",
    "10:00:00",
    "2026-05-01",
    "2026-05-01T10:00",
    "2026-02-30T10:00:00Z",
    "2026-05-01T24:00:00Z",
    "2026-05-01T10:00:00+25:00",
    " 2026-05-01 12:59:00\n",
    "2026-05-01T12:59:00.000001Z",
    "2026-05-01T17:30:00.123456789+05:30",
    "2026-03-08T02:30:00",
    "1969-12-31T23:59:59.5Z",
    "2030-01-01T00:00:00-08:00",
]
IDS = [None, "", " ", "r1", "R1", "r1 ", "s1", "s2", "y" * 36, "y" * 37]
IDS += [f"n{i}" for i in range(60)]
PRODUCTS = ["X1", "X1", "X1", "X1 ", "x1", "X2", "", "é" * 10]
NAMES = ["Kettle", "Kettle", "kettle ", 'L\'Été "2"', "", "😀" * 200]
CATEGORIES = ["Home", "Home", "Home", "home", "Jardín", "Jardi\u0301n", "", None]
COUNTRIES = ["ES", "ES", "es", "NA", "E", "E ", "", None]
SCORES = [None, 0.0, 0.05, -0.05, 0.0499, 0.15, -0.35, 0.0001, -0.0002, 0.95, 1.0, -1.0]

_random = random.Random(7)
_pick = _random.choice


def _pick_with_outliers(outliers: list, typical_values: list):
    return _pick(outliers if _random.random() < 0.05 else typical_values)


def _random_review() -> dict:
    return make_review(
        _pick(IDS),
        product_id=_pick_with_outliers([None, "p" * 11], PRODUCTS),
        product_name=_pick_with_outliers([None, "n" * 201], NAMES),
        category=_pick_with_outliers(["c" * 101], CATEGORIES),
        user_id=_pick_with_outliers(["u" * 37], ["u1", "u2", "", None]),
        rating=_pick([None, 0, 6, *[1, 2, 3, 4, 5] * 4]),
        review_text=_pick(TEXTS),
        country=_pick_with_outliers(["ESP"], COUNTRIES),
        timestamp=_pick(TIMES),
    )


def _random_raw_review() -> dict:
    review = _random_review()
    batch_no = _random.randrange(40)
    landed_at = utc_timestamp("13:00") + timedelta(hours=batch_no % 3 * 12)
    file_metadata = {"batch_file": f"b{batch_no}", "landed_at": landed_at}
    return make_raw_review(
        raw_timestamp=review.pop("timestamp"), **review, **file_metadata
    )


def _random_fact(number: int) -> dict:
    week = number % 3
    event_ts = utc_timestamp("2026-03-02T00:00") + timedelta(
        weeks=week, hours=_random.randrange(0, 48, 3)
    )
    return make_fact(
        f"s{number}",
        product_id=_pick(PRODUCTS),
        product_name=_pick(NAMES),
        category=_pick(CATEGORIES),
        user_id=_pick(["u1", "u2", "u3", "", None]),
        rating=_random.randint(1, 5),
        review_text=_pick([text and text.lower()[:2000] for text in TEXTS]),
        country=_pick(COUNTRIES),
        event_ts=_pick_with_outliers(
            [None, utc_timestamp("1969-12-31T23:59:59.5")], [event_ts]
        ),
        sentiment_score=-0.9 if week == 1 and number % 2 else _pick(SCORES),
        sentiment_label=_pick([None, "Positivo", "Neutro", "Negativo", "Negativo"]),
        processed_at=utc_timestamp("2026-03-20T23:59:59.999999")
        + timedelta(microseconds=number % 5),
    )


EDGE_CASE_LINES = [
    "17",
    "null",
    '"beat"',
    "true",
    "[]",
    "{}",
    json.dumps(
        [make_review("a1", rating=2), make_review("a1", rating=1), make_review("a2")]
    ),
    json.dumps([make_review("mixed"), 5]),
    json.dumps([make_review("holed"), None]),
    json.dumps(make_review(7, user_id=True, extra={"rating": 1}, tags=[1])),
    json.dumps(make_review("q1", rating="5")),
    json.dumps(make_review("q2", rating=4.0)),
    json.dumps(make_review("q3", rating=2**31)),
    json.dumps({"Review_id": "q4", "rating": 5, "país": "😀", "": None, "a.b": 1.5}),
]
MALFORMED_LINES = [
    "id;stars;text",
    '{"review_id": "cut',
    "{'review_id': 'x'}",
    '{"rating": 5,}',
]
MALFORMED_BODIES = [b"", b" ", b"{}{}", b"1 2", b"1]", b"\xef\xbb\xbf{}"]
MALFORMED_BODIES += [b'"\xf1"', "{}".encode("utf-16")]

FILE_NAMES = [
    "batch_20260501T120000_0100.jsonl",
    "batch_20260308T023000_123456789.jsonl",
    "batch_20260230T120000_0100.jsonl",
    "BATCH_20260501T120000_0100.JSONL",
    "copy of a+b (50%20).jsonl",
    "reseñas [1]*.jsonl.jsonl",
    "_hidden",
    "12:30/notes.gz",
]


def _make_landed_files() -> list[dict]:
    file_contents = {
        name: to_json_lines(*(_random_review() for _ in range(25)))
        for name in FILE_NAMES
    }
    file_contents["odd.jsonl"] = (
        "\r\n".join([*EDGE_CASE_LINES, "", " \t"])
        + "\r"
        + to_json_lines(*MALFORMED_LINES, "")
    )
    file_contents["empty.jsonl"] = ""
    return [
        {
            "batch_file": name,
            "landed_at": utc_timestamp(f"13:00:0{i // 2}.000001"),
            "file_text": text,
        }
        for i, (name, text) in enumerate(file_contents.items())
    ]


def _make_run_requests() -> list[dict]:
    invalid_names = [None, "", " odd.jsonl", "ODD.jsonl", "*"]
    file_names = [*FILE_NAMES[1:] * 3, "odd.jsonl", "empty.jsonl", *invalid_names]
    return [
        {
            "run_id": f"run{i}",
            "input_file": name,
            "requested_at": utc_timestamp("23:00")
            + timedelta(minutes=_pick([0, 0, 30, 60, 90])),
            "origin": _pick(["auto", "manual", "Auto"]),
        }
        for i, name in enumerate(file_names)
    ]


def _messages() -> list[dict]:
    bodies = [
        *(_random_review() for _ in range(330)),
        *(line.encode() for line in EDGE_CASE_LINES * 2 + MALFORMED_LINES),
        f"\r\n {json.dumps(make_review('pretty'), indent=2)}\n".encode(),
        *MALFORMED_BODIES,
    ]
    _random.shuffle(bodies)
    times = [
        "12:00:00",
        "12:00:00",
        "12:00:10",
        "12:00:29.999999",
        "12:00:30",
        "12:07:00",
    ]
    return [make_message(i - 5, body, _pick(times)) for i, body in enumerate(bodies)]


def _rows_to_dicts(table_name: str, *rows: tuple) -> list[dict]:
    columns = [field.name for field in INPUT_FIELDS[table_name]]
    return [dict(zip(columns, row, strict=True)) for row in rows]


_LEXICON_LINES = [
    "good\t1.5\t0.4\t[1, 2]",
    " LID \t -0.5",
    "lid\t-1.25",
    "lid\tNaN",
    "bad\t-2.5",
    "very\t3",
    "top\t4.000",
    "over\t4.001",
    "long\t1.2345",
    "comma\t1,5",
    "plus\t+1",
    "huge\t" + "9" * 50,
    "zero\t-0",
    '"quoted"\t001.5',
    "no tab 1.0",
    "\t1.0",
    "# note\t1.0",
    "",
]

TABLES = {
    "raw_reviews": [
        *(_random_raw_review() for _ in range(300)),
        *[make_raw_review("twice")] * 2,
        make_raw_review(None, batch_file="void"),
    ],
    "review_messages": _messages(),
    "landed_files": _make_landed_files(),
    "run_requests": _make_run_requests(),
    "stored_reviews": [
        *map(_random_fact, range(700)),
        make_fact(
            "unscored",
            product_id="X8",
            sentiment_score=None,
            sentiment_label=None,
            country="FR",
        ),
        make_fact("settled", product_id="X9"),
    ],
    "stale_product_summary": _rows_to_dicts(
        "stale_product_summary",
        ("X1", "Old kettle", None, 1, None, None, 1, 0, 0, None),
        ("X8", "Old", "Home", 2, Decimal("4.50"), 0.5, 1, 1, 0, utc_timestamp("01:00")),
        (
            "X9",
            "Kettle",
            "Home",
            1,
            Decimal("5.00"),
            0.4588,
            1,
            0,
            0,
            utc_timestamp("13:00"),
        ),
        (
            "GONE",
            "It's gone ",
            "",
            999,
            Decimal("1.01"),
            -0.0001,
            0,
            0,
            9,
            utc_timestamp("01:00:00.000001"),
        ),
    ),
    "stale_hourly_summary": _rows_to_dicts(
        "stale_hourly_summary",
        *[(utc_timestamp("01:00"), "Home", 3, None, Decimal("3.33"))] * 2,
    ),
    "stale_country_summary": _rows_to_dicts(
        "stale_country_summary", ("FR", 5, 0.5), ("ZZ", 1, None)
    ),
    "job_errors": _rows_to_dicts(
        "job_errors",
        *[(None, None, None, utc_timestamp("01:00"))] * 2,
        ("scoring", "old", "a\nb", utc_timestamp("02:00")),
    ),
    "sentiment_lexicon": _rows_to_dicts(
        "sentiment_lexicon",
        *(
            (word, kind, Decimal(weight))
            for word, (kind, weight) in LEXICON_ENTRIES.items()
        ),
    ),
    "lexicon_upload": _rows_to_dicts("lexicon_upload", *enumerate(_LEXICON_LINES)),
    "documents": _rows_to_dicts(
        "documents", *enumerate([*TEXTS, "not very good.\n" * 5000 + "but bad"])
    ),
}


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, fields in INPUT_FIELDS.items():
        schema = to_arrow_schema(TableSpec(name, fields).schema)
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
