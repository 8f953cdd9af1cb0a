"""DuckDB reference queries for the ``facts`` plans."""

from reviewpulse.plans.shared_sql import (
    FIRST_RAW_REVIEWS,
    VALIDATED_MESSAGES,
    LANDED_FACTS,
    LANDED_REVIEWS,
    SCORED_FILES,
    VIOLATIONS,
    date_of,
    deduplicated,
    first_rows,
    scored,
)


def _fact_columns(text_alias: str) -> str:
    return f"""review_id, product_id, product_name, category, user_id, rating,
        review_text_clean AS {text_alias}, country, event_ts, sentiment_score, sentiment_label,
        processed_at"""


_REQUESTS = """(
    SELECT *, CASE WHEN coalesce(input_file, '') = '' THEN 'no_input'
                   WHEN input_file IN (SELECT batch_file FROM landed_files) THEN 'ok'
                   ELSE 'not_found' END AS run_status
    FROM run_requests)"""

_RUN_ROWS = f"""(
    SELECT *, requested_at AS processed_at
    FROM run_requests JOIN {SCORED_FILES} ON input_file = batch_file)"""

STORE_TABLES = """
SELECT 'reviews_sentiment' AS table_name,
    'review_id,product_id,product_name,category,user_id,rating,review_text,country,event_ts,'
        || 'sentiment_score,sentiment_label,processed_at' AS column_names,
    0::BIGINT AS rows_at_creation, count(*) AS rows_after_restart FROM stored_reviews
UNION ALL
SELECT 'agg_by_product',
    'product_id,product_name,category,total_reviews,avg_rating,avg_sentiment,'
        || 'positivos,neutros,negativos,last_updated', 0, count(*) FROM stale_product_summary
UNION ALL
SELECT 'agg_timeseries', 'hour_bucket,category,num_reviews,avg_sentiment,avg_rating', 0, count(*)
FROM stale_hourly_summary
UNION ALL
SELECT 'agg_by_country', 'country,total_reviews,avg_sentiment', 0, count(*)
FROM stale_country_summary
UNION ALL
SELECT 'job_errors', 'job_name,run_id,error_message,failed_at', 0, count(*) FROM job_errors"""

FACTS_AFTER_SCORING = f"""
SELECT * FROM stored_reviews
UNION ALL
SELECT {_fact_columns("review_text")}
FROM {LANDED_FACTS} ANTI JOIN stored_reviews USING (review_id)"""

FACTS_AFTER_STRICT_SCORING = f"""
WITH failed AS (SELECT batch_file FROM {deduplicated(LANDED_REVIEWS)} WHERE {VIOLATIONS} <> ''),
sound AS (
    SELECT *, landed_at AS processed_at FROM {SCORED_FILES} ANTI JOIN failed USING (batch_file))
SELECT * FROM stored_reviews
UNION ALL
SELECT {_fact_columns("review_text")}
FROM {first_rows("sound", "review_id", "landed_at, batch_file")}
ANTI JOIN stored_reviews USING (review_id)"""

FACTS_AFTER_LOADING = f"""
SELECT review_id, product_id, rating, event_ts, processed_at, NULL AS batch_file FROM stored_reviews
UNION ALL
SELECT review_id, product_id, rating, event_ts, processed_at, batch_file
FROM {FIRST_RAW_REVIEWS} ANTI JOIN stored_reviews USING (review_id)"""

STRICT_BATCH_OUTCOMES = f"""
WITH kept AS MATERIALIZED (
    SELECT *, {VIOLATIONS} <> '' AS refused FROM {deduplicated("raw_reviews")}),
sound AS (
    SELECT * FROM kept ANTI JOIN stored_reviews USING (review_id)
    WHERE batch_file NOT IN (SELECT batch_file FROM kept WHERE refused)),
inserted AS (
    SELECT batch_file, count(*) AS n
    FROM {first_rows("sound", "review_id", "landed_at, batch_file")} GROUP BY ALL)
SELECT batch_file, if(bool_or(refused), 'failed', 'ok') AS batch_status,
    count(refused) AS rows_kept,
    count(*) FILTER (refused) AS rows_refused, coalesce(max(n), 0) AS rows_inserted
FROM (SELECT DISTINCT batch_file FROM raw_reviews)
LEFT JOIN kept USING (batch_file) LEFT JOIN inserted USING (batch_file)
GROUP BY ALL"""

RUN_LOG = f"""
WITH ran AS MATERIALIZED {_RUN_ROWS},
files AS (SELECT batch_file AS input_file, count(*) AS n_read FROM {LANDED_REVIEWS} GROUP BY ALL),
kept AS (SELECT run_id, count(*) AS n_scored FROM ran GROUP BY ALL),
inserted AS (
    SELECT run_id, count(*) AS n_inserted
    FROM {first_rows("ran", "review_id", "requested_at, run_id")}
    ANTI JOIN stored_reviews USING (review_id) GROUP BY ALL)
SELECT run_id, input_file, run_status, coalesce(n_read, 0) AS rows_read,
    coalesce(n_scored, 0) AS rows_scored, coalesce(n_inserted, 0) AS rows_inserted
FROM {_REQUESTS} LEFT JOIN files USING (input_file) LEFT JOIN kept USING (run_id)
LEFT JOIN inserted USING (run_id)"""

FACTS_ADDED_WITH_REPLAY = f"""
WITH batches AS MATERIALIZED {SCORED_FILES},
attempts AS (
    SELECT batches.*, requested_at AS processed_at, false AS from_replay,
        requested_at AS turn, run_id AS tie_break
    FROM batches JOIN run_requests ON input_file = batch_file AND origin = 'auto'
    UNION ALL
    SELECT *, TIMESTAMPTZ '2026-05-01 00:00:00+00', true, landed_at, batch_file FROM batches)
SELECT review_id, batch_file, rating, sentiment_score, processed_at, from_replay
FROM {first_rows("attempts", "review_id", "from_replay, turn, tie_break")}
ANTI JOIN stored_reviews USING (review_id)"""

ARCHIVED_BATCHES = f"""
SELECT {date_of("requested_at")} AS run_date, batch_file,
    strftime(run_date, '%Y/%m/%d/') || replace(batch_file, '.jsonl', '') || '.parquet'
        AS archive_key,
    {_fact_columns("review_text_clean")}
FROM {_RUN_ROWS}
QUALIFY row_number() OVER (
    PARTITION BY run_date, batch_file, review_id ORDER BY requested_at DESC) = 1"""

REBUILT_FACTS = f"""
SELECT {_fact_columns("review_text")}, count(*) OVER (PARTITION BY review_id) AS n_copies
FROM ({ARCHIVED_BATCHES})
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY processed_at, batch_file) = 1"""

_OLD_RESULTS = """(
    SELECT review_id, review_text, sentiment_score AS old_score, sentiment_label AS old_label
    FROM stored_reviews)"""

RESCORED_FACTS = f"""
SELECT review_id, old_score, old_label, sentiment_score, sentiment_label,
    sentiment_label IS DISTINCT FROM old_label AS label_changed
FROM {scored(_OLD_RESULTS)}"""

FAILURE_LOG = f"""
SELECT job_name, run_id, error_message, failed_at FROM job_errors
UNION ALL
SELECT 'ingest', message_id::VARCHAR, verdict, received_at
FROM {VALIDATED_MESSAGES} WHERE verdict <> 'accepted'
UNION ALL
SELECT 'scoring', run_id, run_status, requested_at FROM {_REQUESTS} WHERE run_status <> 'ok'"""
