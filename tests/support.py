"""Shared test data builders and assertion helpers. All reviews are synthetic."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from reviewpulse.schemas import COLUMN_BY_JSON_KEY, TableSpec
from reviewpulse.session import create_local_df
from reviewpulse.sources.datasets import INPUT_FIELDS

LEXICON_ENTRIES = {
    "good": ("valence", "2.0"),
    "bueno": ("valence", "2.0"),
    "great": ("valence", "3.0"),
    "ok": ("valence", "0.1"),
    "plain": ("valence", "0"),
    "slow": ("valence", "-1.0"),
    "poor": ("valence", "-2.0"),
    "bad": ("valence", "-2.5"),
    "awful": ("valence", "-3.0"),
    "very": ("booster", "0.293"),
    "muy": ("booster", "0.293"),
    "slightly": ("booster", "-0.293"),
    "not": ("negator", "0"),
    "never": ("negator", "0"),
    "no": ("negator", "0"),
    "but": ("contrast", "0"),
    "pero": ("contrast", "0"),
}


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. The date defaults to 2026-05-01 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2026-05-01T{text}"
    ).replace(tzinfo=UTC)


def make_review(review_id, **overrides) -> dict:
    """Build a review payload as sent by a producer."""
    return {
        "review_id": review_id,
        "product_id": "X1",
        "product_name": "Kettle",
        "category": "Home",
        "user_id": "u1",
        "rating": 5,
        "review_text": "Good",
        "country": "ES",
        "timestamp": "2026-05-01T10:05:00+00:00",
    } | overrides


def make_raw_review(review_id, **overrides) -> dict:
    """Build a review record as parsed from a landing file."""
    parsed = {
        COLUMN_BY_JSON_KEY[json_key]: value
        for json_key, value in make_review(review_id).items()
    }
    return (
        parsed
        | {"batch_file": "a.jsonl", "landed_at": utc_timestamp("13:00")}
        | overrides
    )


def make_fact(review_id, **overrides) -> dict:
    """Build a review record as stored in the fact table."""
    fact_fields = {
        "review_text": "good",
        "event_ts": utc_timestamp("10:05"),
        "sentiment_score": 0.4588,
        "sentiment_label": "Positivo",
        "processed_at": utc_timestamp("13:00"),
    }
    return make_review(review_id) | fact_fields | overrides


def make_message(message_id: int, body, received_at: str = "12:00") -> dict:
    """Build a queue message, serialising the body as JSON unless it is already bytes."""
    payload = (
        body
        if isinstance(body, bytes)
        else json.dumps(body, ensure_ascii=False).encode()
    )
    return {
        "message_id": message_id,
        "received_at": utc_timestamp(received_at),
        "body": payload,
    }


def table(spark, name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame from records using the named input table's schema."""
    spec = TableSpec(name, INPUT_FIELDS[name])
    return create_local_df(
        spark, [tuple(r[c] for c in spec.columns) for r in records], spec.schema
    )


def to_json_lines(*reviews) -> str:
    return "\n".join(
        r if isinstance(r, str) else json.dumps(r, ensure_ascii=False) for r in reviews
    )


def write_landing_file(
    landing_dir: Path, name: str, reviews: list, landed_at: str = "13:00"
) -> None:
    path = landing_dir / name
    path.write_bytes(to_json_lines(*reviews).encode())
    os.utime(path, (utc_timestamp(landed_at).timestamp(),) * 2)


def collect_tuples(frame: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC."""
    return _arrow_to_tuples(frame.toArrow())


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    return _sort_rows(collect_tuples(frame.select(*columns) if columns else frame))


def evaluate(spark, expression, values: list, type_name: str = "string") -> list:
    """Evaluate ``expression(column)`` for each value in Spark tasks, avoiding constant folding."""
    input_df = create_local_df(
        spark, list(enumerate(values)), f"n int, value {type_name}"
    ).repartition(2)
    result_df = input_df.select("n", expression(input_df.value).alias("result"))
    return [result for _, result in rows(result_df)]


def sql_result(data_dir: str, sql: str):
    with duckdb.connect() as connection:
        for name in INPUT_FIELDS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _sort_rows(_arrow_to_tuples(sql_result(data_dir, sql)))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = sql_result(data_dir, sql)
    assert result_df.columns == expected.column_names
    actual_rows = rows(result_df)
    expected_rows = _sort_rows(_arrow_to_tuples(expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            pytest.approx(value, abs=1e-10) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual_rows) == len(expected_rows)


def final_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _arrow_to_tuples(arrow_table) -> list[tuple]:
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def _sort_rows(tuples: list[tuple]) -> list[tuple]:
    def sort_key(row):
        return [(v is None, round(v, 8) if isinstance(v, float) else v) for v in row]

    return sorted(tuples, key=sort_key)
