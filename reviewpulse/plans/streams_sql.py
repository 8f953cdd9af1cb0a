"""DuckDB reference queries for the final results of the ``streams`` plans."""

from reviewpulse.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    FEED_ORDER,
    IS_VALID,
    VALIDATED_MESSAGES,
    LANDED_FACTS,
    REVIEW_COLUMNS,
    VIOLATIONS,
    by_product,
    truncate_timestamp,
    date_of,
    first_rows,
    parse_review_lines,
    scored,
    storable,
    stored_hours,
    with_event_time,
)

PRODUCTS_FROM_FILES = f"SELECT * FROM {by_product(LANDED_FACTS)}"

_QUEUED_REVIEWS = parse_review_lines(
    f"(SELECT message_id, received_at, message::VARCHAR AS line FROM {ACCEPTED_MESSAGES})"
)
_QUEUED_FACTS = first_rows(
    f"(SELECT * FROM {with_event_time(_QUEUED_REVIEWS)} WHERE {VIOLATIONS} = '')",
    "review_id",
    f"received_at, message_id, event_ts, {REVIEW_COLUMNS}",
)

HOURS_FROM_MESSAGES = f"SELECT * FROM {stored_hours(scored(_QUEUED_FACTS))}"

_BATCHED_REVIEWS = parse_review_lines("""(SELECT batch_file, file_no AS landed_at, line
        FROM numbered JOIN files USING (tick, batch_no))""")

_BATCHED_REVIEWS_CTE = f"""
WITH numbered AS MATERIALIZED (
    SELECT received_at, message::VARCHAR AS line,
        floor(epoch_us(received_at) / 30000000)::BIGINT AS tick,
        (row_number() OVER (PARTITION BY tick ORDER BY received_at, message_id) - 1) // 100
            AS batch_no
    FROM {ACCEPTED_MESSAGES}),
batches AS (
    SELECT tick, batch_no, count(*) AS n_lines,
        if(count(*) = 100, max(received_at), to_timestamp((tick + 1) * 30)) AS closed_at,
        {truncate_timestamp("second", "closed_at")} AS flushed_at
    FROM numbered GROUP BY tick, batch_no),
files AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY tick, batch_no) AS file_no,
        row_number() OVER (PARTITION BY flushed_at, n_lines ORDER BY tick, batch_no) AS repeat_no,
        printf('batch_%s_%04d%s.jsonl', strftime(flushed_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S'),
            n_lines, if(repeat_no > 1, '-' || repeat_no, '')) AS batch_file
    FROM batches),
reviews AS MATERIALIZED {_BATCHED_REVIEWS}"""

ARCHIVED_MESSAGES = f"""{_BATCHED_REVIEWS_CTE}
SELECT {date_of("closed_at")} AS run_date, batch_file, review_id, product_id, product_name,
    category, user_id, rating, review_text_clean, country, event_ts, sentiment_score,
    sentiment_label, closed_at AS processed_at
FROM {scored(storable("reviews"))} JOIN files USING (batch_file)"""

FILE_RUNS = f"""{_BATCHED_REVIEWS_CTE},
kept AS (
    SELECT batch_file, landed_at = min(landed_at) OVER (PARTITION BY review_id) AS is_first
    FROM {storable("reviews")})
SELECT batch_file, flushed_at, n_lines::INTEGER AS declared_lines, n_lines,
    coalesce(n_read, 0) AS rows_read, coalesce(n_kept, 0) AS rows_scored,
    coalesce(n_first, 0) AS rows_inserted, rows_read AS replay_rows_read,
    0::BIGINT AS replay_rows_inserted
FROM files
LEFT JOIN (SELECT batch_file, count(*) AS n_read FROM reviews GROUP BY ALL) USING (batch_file)
LEFT JOIN (
    SELECT batch_file, count(*) AS n_kept, count(*) FILTER (is_first) AS n_first
    FROM kept GROUP BY ALL) USING (batch_file)"""

FIRST_ARRIVALS = f"""
SELECT review_id, landed_at, batch_file, product_id, rating FROM raw_reviews WHERE {IS_VALID}
QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY landed_at, batch_file, product_id NULLS FIRST, rating) = 1"""

INGEST_HEALTH = f"""
SELECT {truncate_timestamp("minute", "received_at")} AS minute_start, count(*) AS n_messages,
    sum(octet_length(body))::BIGINT AS n_bytes,
    count(*) FILTER (verdict = 'accepted') AS n_accepted,
    count(*) FILTER (verdict = 'bad_json') AS n_bad_json,
    count(*) FILTER (verdict = 'bad_utf8') AS n_bad_utf8
FROM {VALIDATED_MESSAGES} GROUP BY ALL"""

LIVE_HOURS = f"SELECT * FROM {stored_hours('stored_reviews')}"

LIVE_KPIS = f"""
SELECT category, count(*) AS total_reviews, count(DISTINCT product_id) AS n_products,
    count(*) FILTER (in_feed) AS feed_size,
    coalesce(avg(sentiment_score::DECIMAL(9, 4)) FILTER (in_feed), 0)::DOUBLE AS avg_sentiment,
    100 * count(*) FILTER (in_feed AND sentiment_label = 'Positivo') / feed_size AS pct_positive
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY {FEED_ORDER}) <= 200 AS in_feed
      FROM stored_reviews)
GROUP BY category"""

NEGATIVE_BURSTS = """
SELECT product_id, to_timestamp(slot * 21600) AS window_start, count(*) AS n_reviews,
    count(*) FILTER (sentiment_label = 'Negativo') AS n_negative
FROM (SELECT *, floor(epoch_us(event_ts) / 21600000000)::BIGINT - unnest([0, 1, 2, 3]) AS slot
      FROM stored_reviews WHERE event_ts IS NOT NULL)
GROUP BY ALL HAVING n_negative >= 3 AND 2 * n_negative >= n_reviews"""
