"""Test column expressions against hand-computed values and plain Python. Bad input is synthetic."""

import json
import random
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

from pyspark.sql import functions as F

from reviewpulse.functions import means, names, payloads, text, times
from reviewpulse.plans.messages import encode_messages
from reviewpulse.schemas import REVIEW_COLUMNS, REVIEW_MESSAGE
from reviewpulse.session import create_local_df
from reviewpulse.sources.datasets import Dataset
from tests.support import utc_timestamp, evaluate, collect_tuples, rows


def assert_expression_results(
    spark, expression, expected: dict, type_name: str = "string"
) -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, list(expected), type_name)))
        == expected
    )


def test_clean_text(spark):
    expected = {
        None: "",
        "": "",
        " \u00a0\x1c\x85\u3000": "",
        "  GREAT   Value!! ": "great value!!",
        "¡Qué BUENO!": " qué bueno!",
        "don't buy": "don t buy",
        "nice :)": "nice ",
        "top 👍 ": "top ",
        "a_b 5/5": "a_b 5 5",
        "Straße 好": "straße 好",
        "m² ½": "m² ½",
        "\tok\n": "ok",
        "@@@": " ",
        "cafe\u0301s": "cafe s",
        "İYİ ΟΔΟΣ": "i yi οδος",
        "\u200bhidden\ufeff": " hidden ",
    }
    assert_expression_results(spark, text.clean_text, expected)


def test_clean_text_matches_unicode_category_reference(spark):
    def clean_text_reference(value: str) -> str:
        runs = groupby(
            value.lower().strip(),
            lambda c: unicodedata.category(c)[0] in "LN" or c in "_.,!?",
        )
        return "".join("".join(run) if is_allowed else " " for is_allowed, run in runs)

    rng = random.Random(1)
    alphabet = "aZ9 _.,!?'-\t\n\r\x00\x1f\x85\u00a0\u2028\u0301ÑßİǅⅧ²好𐐀👍   "
    samples = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    assert evaluate(spark, text.clean_text, samples) == [
        clean_text_reference(sample) for sample in samples
    ]


def test_tokens_strip_only_leading_and_trailing_punctuation(spark):
    expected = {None: [], " ": [], "!? _": [], " a, __b.c?! é": ["a", "b.c", "é"]}
    assert_expression_results(spark, text.tokens, expected)


def test_long_dotted_word_is_single_token(spark):
    word = "a." * 200_000 + "a"
    assert evaluate(spark, text.tokens, [word + "." * 200_000]) == [[word]]


def test_word_pairs(spark):
    expected = {"": [], "a": [], "a b. a b": ["a b", "b a", "a b"]}
    assert_expression_results(
        spark, lambda value: text.word_pairs(text.tokens(value)), expected
    )


def test_event_time_parses_valid_timestamps(spark):
    expected = {
        "2026-05-01T12:00:00+02:00": utc_timestamp("10:00"),
        "2026-05-01T04:30:00-05:30": utc_timestamp("10:00"),
        "\t2026-05-01 10:00:00 \n": utc_timestamp("10:00"),
        "2026-05-01": utc_timestamp("00:00"),
        "2026-05-01T10:00:00.123456789Z": utc_timestamp("10:00:00.123456"),
        "2026-03-08T02:30:00": utc_timestamp("2026-03-08T02:30"),
        "1500-01-01": utc_timestamp("1500-01-01"),
        "2024-02-29": utc_timestamp("2024-02-29"),
    }
    assert_expression_results(spark, times.event_time, expected)


def test_event_time_returns_null_for_invalid_timestamps(spark):
    day = "2026-05-01"
    samples = [
        None,
        "",
        "junk",
        "now",
        "2026",
        "2026-5-1",
        "10:00:00",
        "2026-02-29",
        "0000-01-01",
    ]
    samples += [
        day + suffix
        for suffix in ("Z", "T", "T10:00", "t10:00:00", "T24:00:00", "\u00a0")
    ]
    samples += [
        f"{day}T10:00:{suffix}"
        for suffix in ("60", "00.", "00+0200", "00+24:00", "00+01:60")
    ]
    samples += [f"{day}T10:00:00.1234567890", "２０２６-05-01"]
    assert evaluate(spark, times.event_time, samples) == [None] * len(samples)


def test_time_buckets_use_utc_before_and_after_epoch(spark):
    timestamps = [
        utc_timestamp("1969-12-31T23:59:59.5"),
        utc_timestamp("2026-05-04T00:10"),
    ]

    def evaluate_on_timestamps(expression):
        return evaluate(spark, expression, timestamps, "timestamp")

    assert evaluate_on_timestamps(times.hour_bucket) == [
        utc_timestamp("1969-12-31T23:00"),
        utc_timestamp("2026-05-04T00:00"),
    ]
    assert evaluate_on_timestamps(times.utc_date) == [
        date(1969, 12, 31),
        date(2026, 5, 4),
    ]
    assert evaluate_on_timestamps(times.week_start) == [
        date(1969, 12, 29),
        date(2026, 5, 4),
    ]
    assert evaluate_on_timestamps(times.compact_utc) == [
        "19691231T235959",
        "20260504T001000",
    ]


def test_batch_names_round_trip(spark):
    batches = [
        (utc_timestamp("2026-03-08T02:30:05"), 7),
        (utc_timestamp("23:59:59"), 123456),
    ]
    name = names.batch_name("flushed_at", "n")
    result_df = create_local_df(spark, batches, "flushed_at timestamp, n long").select(
        name, names.parse_flush_time(name), names.parse_line_count(name)
    )
    assert rows(result_df) == [
        ("batch_20260308T023005_0007.jsonl", *batches[0]),
        ("batch_20260501T235959_123456.jsonl", *batches[1]),
    ]


def test_divide_half_up_matches_decimal_arithmetic(spark):
    pairs = [(total, count) for total in range(-30, 31) for count in range(1, 13)]
    result_df = create_local_df(spark, pairs, "total long, n long").select(
        means.divide_half_up(F.col("total"), F.col("n"))
    )
    assert collect_tuples(result_df) == [
        ((Decimal(t) / n).quantize(1, ROUND_HALF_UP),) for t, n in pairs
    ]


def test_means_round_half_away_from_zero_and_skip_nulls(spark):
    records = [("a", 1, None)] * 198 + [
        ("a", 1, 0.4588),
        ("a", 2, -0.5423),
        ("b", 3, None),
    ]
    schema = "key string, rating int, sentiment_score double"
    grouped = create_local_df(spark, records, schema).groupBy("key")
    assert rows(grouped.agg(means.mean_rating(), means.mean_score())) == [
        ("a", 1.01, -0.0418),
        ("b", 3.0, None),
    ]


def test_score_units_are_exact_for_all_four_decimal_scores(spark):
    scores_df = spark.range(-10_000, 10_001).withColumn(
        "sentiment_score", F.col("id") / 10_000
    )
    assert scores_df.where(means.score_units() != F.col("id")).isEmpty()
    actual = evaluate(
        spark, means.score_units, [0.00145, -0.00145, 0.00144, float("nan")], "double"
    )
    assert actual == [15, -15, 14, None]


def test_payload_validation_detects_invalid_json_and_utf8(spark):
    accepted = [
        b"42",
        b" null\n",
        b"[]",
        b'{"a": {"b": [1e999]}}',
        '"ñ"'.encode(),
        b"-0.5E+2",
    ]
    bad_json = [
        b"",
        b" ",
        b"{bad",
        b"{'a': 1}",
        b"[1,]",
        b"01",
        b"1.",
        b"truex",
        b"\xef\xbb\xbf1",
    ]
    bad_json += [b"{} {}", b"1,2", b"1]", b"1}", b'1,"a":2']
    bad_json += [b'"a\tb"', b"1\x00", b"/**/1", b"\x0c1"]
    bad_utf8 = [b'"\xf1"', b'"\xed\xa0\x80"', b'"\xc0\xaf"', b'"\xf4\x90\x80\x80"']
    expected = (
        dict.fromkeys(accepted, "accepted")
        | dict.fromkeys(bad_json, "bad_json")
        | dict.fromkeys(bad_utf8, "bad_utf8")
    )
    assert_expression_results(spark, payloads.verdict, expected, "binary")


def test_payload_validation_is_independent_of_length(spark):
    huge_string = "é\\n" * 10_500_000
    valid = [
        f'"{huge_string}"',
        "9" * 1001,
        f"[0.{'1' * 2000}e5]",
        f'{{"{"n" * 60_000}": 1}}',
    ]
    valid.append("[" * 999 + "]" * 999)
    long_string = 'a\\"' * 5000
    malformed = [
        f'"{long_string}',
        f'"{long_string}\t"',
        f'["{long_string}\\x"]',
        "0" + "9" * 1001,
        f'"{long_string}" 1',
    ]
    bodies = [text.encode() for text in valid + malformed]
    statuses = evaluate(spark, payloads.verdict, bodies, "binary")
    assert statuses == ["accepted"] * len(valid) + ["bad_json"] * len(malformed)


def test_payloads_round_trip(spark, awkward_dir):
    encoded = [
        payload for (payload,) in rows(encode_messages(spark, awkward_dir), "payload")
    ]
    decoded = [json.loads(payload) for payload in encoded]
    originals = rows(Dataset(spark, awkward_dir).read("raw_reviews"), *REVIEW_COLUMNS)
    values = [tuple(record.values()) for record in decoded]
    assert sorted(values, key=repr) == sorted(originals, key=repr)
    assert {tuple(record) for record in decoded} == {tuple(REVIEW_MESSAGE.columns)}
    assert not any("\n" in payload or "\r" in payload for payload in encoded)
    assert any("👍" in payload for payload in encoded)
