"""DuckDB reference queries for the ``preparation`` plans."""

from reviewpulse.plans.shared_sql import (
    IS_VALID,
    LANDED_REVIEWS,
    REVIEW_COLUMNS,
    VIOLATIONS,
    clean_text,
    truncate_timestamp,
    date_of,
    deduplicated,
    with_event_time,
)

FILE_REVIEWS = f"SELECT batch_file, {REVIEW_COLUMNS} FROM {LANDED_REVIEWS}"

FILE_INVENTORY = r"""
WITH parts AS (
    SELECT batch_file, strlen(file_text) AS size_bytes,
        regexp_extract(batch_file, '^batch_(\d{8}T\d{6})_(\d{4,9})\.jsonl$', ['at', 'lines'])
            AS name
    FROM landed_files),
named AS (
    SELECT *, try_strptime(name.at, '%Y%m%dT%H%M%S') AT TIME ZONE 'UTC' AS flushed_at FROM parts)
SELECT batch_file, size_bytes, flushed_at,
    if(flushed_at IS NULL, NULL, try_cast(name.lines AS INTEGER)) AS declared_lines,
    count(run_id) AS n_requests, min(requested_at) AS first_requested_at
FROM named LEFT JOIN run_requests ON input_file = batch_file
GROUP BY ALL"""

CLEANED_TEXTS = f"""
SELECT review_id, batch_file, review_text, {clean_text("review_text")} AS review_text_clean
FROM raw_reviews"""

EVENT_TIMES = f"""
SELECT review_id, batch_file, raw_timestamp, event_ts, {truncate_timestamp("hour", "event_ts")} AS hour_bucket
FROM {with_event_time("raw_reviews")}"""

VALID_REVIEWS = f"SELECT * FROM raw_reviews WHERE {IS_VALID}"

DEDUPLICATED_BATCHES = f"SELECT * FROM {deduplicated('raw_reviews')}"

REJECTED_REVIEWS = f"""
SELECT review_id, batch_file, {VIOLATIONS} AS violations FROM raw_reviews WHERE violations <> ''"""

STAGE_COUNTS = f"""
SELECT batch_file, count(*) AS rows_read, count(review_id) AS rows_with_id,
    count(*) FILTER ({IS_VALID}) AS rows_valid,
    count(DISTINCT review_id) FILTER ({IS_VALID}) AS rows_distinct,
    count(DISTINCT review_id) FILTER ({IS_VALID} AND is_stored) AS rows_already_stored
FROM raw_reviews
LEFT JOIN (SELECT review_id, true AS is_stored FROM stored_reviews) USING (review_id)
GROUP BY ALL"""

ARRIVAL_DELAYS = f"""
SELECT {date_of("landed_at")} AS landed_date,
    CASE WHEN event_ts IS NULL THEN 'unknown'
         WHEN landed_at < event_ts THEN 'ahead'
         WHEN landed_at < event_ts + INTERVAL 1 MINUTE THEN 'under_minute'
         WHEN landed_at < event_ts + INTERVAL 1 HOUR THEN 'under_hour'
         WHEN landed_at < event_ts + INTERVAL 24 HOUR THEN 'under_day'
         ELSE 'day_or_more' END AS delay_band,
    count(*) AS n_rows, count(DISTINCT {truncate_timestamp("hour", "event_ts")}) AS n_hours,
    min(event_ts) AS oldest_event
FROM {with_event_time("raw_reviews")} GROUP BY ALL"""

CONFLICTING_REDELIVERIES = f"""
WITH seen AS (
    SELECT review_id, product_id, rating, {clean_text("review_text")} AS text, batch_file
    FROM raw_reviews WHERE {IS_VALID}
    UNION ALL
    SELECT review_id, product_id, rating, coalesce(review_text, ''), NULL FROM stored_reviews)
SELECT review_id, count(DISTINCT (product_id, rating, text)) AS n_versions,
    count(batch_file) AS n_deliveries, count(DISTINCT batch_file) AS n_batches,
    bool_or(batch_file IS NULL) AS is_stored, min(rating) AS min_rating, max(rating) AS max_rating
FROM seen GROUP BY review_id HAVING n_versions > 1"""
