"""Test the landing directory, queue and relational database. Malformed lines are synthetic."""

import pytest
from pyspark.sql import functions as F
from reviewpulse.jobs.summaries import update_summaries
from reviewpulse.operators.messages import decode_reviews
from reviewpulse.reports.intake import preview
from reviewpulse.schemas import (
    COUNTRY_SUMMARY,
    FACTS,
    HOURLY_SUMMARY,
    PRODUCT_SUMMARY,
    REVIEW_COLUMNS,
)
from reviewpulse.session import create_local_df
from reviewpulse.sources import queue
from tests import awkward
from tests.support import (
    utc_timestamp,
    to_json_lines,
    write_landing_file,
    make_message,
    make_raw_review,
    make_review,
    rows,
    table,
)


def test_manually_copied_files_keep_their_names(landing, landing_dir):
    names = ["a b+c.jsonl", "50%20.jsonl", "[1]*.jsonl"]
    for name in names:
        write_landing_file(landing_dir, name, [make_review(name)], landed_at="13:00:05")
    write_landing_file(landing_dir, "empty.jsonl", [])
    assert dict(rows(landing.listing())) == {
        p.name: p.stat().st_size for p in landing_dir.iterdir()
    }
    for name in names:
        actual = rows(
            landing.read_files([name, name]), "batch_file", "review_id", "landed_at"
        )
        assert actual == [(name, name, utc_timestamp("13:00:05"))]


def test_restored_files_are_byte_identical(spark, landing, landing_dir):
    content = "ñ\r\n\nlast line without an end"
    landing.write(
        create_local_df(
            spark, [("a.jsonl", content)], "batch_file string, file_text string"
        )
    )
    assert {p.name: p.read_bytes() for p in landing_dir.iterdir()} == {
        "a.jsonl": content.encode()
    }


def test_only_requested_files_are_read(spark, landing, landing_dir):
    for name in "abc":
        write_landing_file(landing_dir, name, [make_review(name)])
    invalid_names = [
        None,
        "",
        "*",
        "../landing/b",
        "./b",
        "/b",
        "b/",
        "b/c",
        "x" * 300,
        "b\x00",
    ]
    requested_df = create_local_df(
        spark, list(zip(["a", "c", "c", *invalid_names])), "batch_file string"
    )
    assert rows(landing.read_wanted(requested_df)) == rows(
        landing.read_files(["a", "c"])
    )


def test_all_listed_files_are_readable(spark, landing, landing_dir):
    (landing_dir / "old").mkdir()
    manual_names = [
        "_manual.jsonl",
        "12:30.jsonl",
        "old/a.jsonl",
        "batch_20260501T120000_0001.jsonl",
    ]
    for name in manual_names:
        write_landing_file(landing_dir, name, [make_review(name), "", "{cut"])
    for name in (".a.jsonl.crc", "_SUCCESS", "b.jsonl._COPYING_"):
        write_landing_file(landing_dir, name, [make_review(name)])
    written_names = ["batch_20260501T120030_0001-2.jsonl", "_odd/name.gz"]
    files = [(name, to_json_lines(make_review(name), "{cut")) for name in written_names]
    landing.write(create_local_df(spark, files, "batch_file string, file_text string"))
    listed_names = [name for name, _ in rows(landing.listing())]
    assert listed_names == sorted(manual_names + written_names)
    actual = rows(landing.read_files(listed_names), "batch_file", "review_id")
    assert actual == [
        (name, review_id) for name in listed_names for review_id in (name, None)
    ]


def test_write_rejects_overwrite_with_different_content(spark, landing, landing_dir):
    def write_file(text: str) -> None:
        files_df = create_local_df(
            spark, [("a.jsonl", text)], "batch_file string, file_text string"
        )
        landing.write(files_df)

    write_file("1")
    write_file("1")
    with pytest.raises(Exception, match="holds another batch"):
        write_file("2")
    assert (landing_dir / "a.jsonl").read_text() == "1"


def test_numeric_literals_are_preserved_in_messages_and_files(
    spark, landing, landing_dir
):
    numbers = ["1.50", "1e999", "-0", f"{10**20}.1", f"{10**20}.2", "9" * 1001]
    lines = [
        f'{{"review_id": {n}, "review_text": "{{\\"user_id\\": 1.50}}"}}'
        for n in numbers
    ]
    expected = sorted((number, '{"user_id": 1.50}') for number in numbers)
    messages = table(
        spark, "review_messages", [make_message(0, line.encode()) for line in lines]
    )
    assert rows(decode_reviews(messages), "review_id", "review_text") == expected
    for name in ("a.jsonl", "_a.jsonl"):
        write_landing_file(landing_dir, name, lines)
        assert rows(landing.read_files([name]), "review_id", "review_text") == expected


def test_empty_file_list_or_missing_file_raises(spark, landing, landing_dir):
    write_landing_file(landing_dir, "a.jsonl", [make_review("r1")])
    for names, error in [([], ValueError), (["a.jsonl", "A.jsonl"], FileNotFoundError)]:
        with pytest.raises(error):
            landing.read_files(names)
        with pytest.raises(error):
            landing.require(
                create_local_df(spark, [(name,) for name in names], "batch_file string")
            )


def test_read_in_order_returns_same_reviews_in_file_and_line_order(spark, landing):
    files = [
        ("c.jsonl", to_json_lines(make_review("z"), make_review("y"), ""), 999),
        ("b.jsonl", to_json_lines(make_review("x"), ""), 1000),
        ("a.jsonl", to_json_lines(*awkward.EDGE_CASE_LINES, ""), 1001),
    ]
    files_df = create_local_df(
        spark, files, "batch_file string, file_text string, file_no int"
    )
    landing.write(files_df)
    ordered_df = landing.read_in_order(files_df, ["file_no"])
    assert rows(ordered_df.drop("line_order")) == rows(landing.read())
    assert [row.review_id for row in ordered_df.orderBy("line_order").take(3)] == [
        "z",
        "y",
        "x",
    ]


def test_stream_inherits_session_config(spark, configure, landing):
    settings = {"fs.example.endpoint": "made-up", "spark.sql.shuffle.partitions": "7"}
    configure(settings)
    stream_session = landing.stream().sparkSession
    assert {key: stream_session.conf.get(key, None) for key in settings} == settings
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    assert (
        stream_session.conf.get(parallelism_key),
        spark.conf.get(parallelism_key, None),
    ) == ("4", None)


def test_preview(landing, landing_dir):
    write_landing_file(
        landing_dir, "a.jsonl", [*(make_review(f"r{n}") for n in range(7)), "{cut"]
    )
    result = preview(landing.read())
    assert (result.n_rows, len(result.first_rows)) == (8, 5)
    assert "rating: integer" in str(result)


def test_reviews_round_trip_through_kafka_records(spark):
    reviews = table(
        spark,
        "raw_reviews",
        [make_raw_review("r1", review_text='"¡Sí!"\n', country=None)],
    )
    records = queue.to_kafka_records(reviews).select(
        F.col("value").cast("binary"),
        F.explode(F.lit([0, 1])).alias("partition"),
        F.lit(5).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    decoded_df = decode_reviews(queue.from_kafka_records(records))
    assert rows(decoded_df, *REVIEW_COLUMNS) == rows(reviews, *REVIEW_COLUMNS) * 2
    assert len(set(rows(decoded_df, "message_id"))) == 2


def countries(spark, *records):
    return create_local_df(spark, records, COUNTRY_SUMMARY.schema)
