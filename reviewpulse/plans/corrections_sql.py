"""DuckDB reference queries for the ``corrections`` plans."""

from reviewpulse.plans.facts_sql import FACTS_AFTER_SCORING
from reviewpulse.plans.preparation_sql import FILE_INVENTORY
from reviewpulse.plans.shared_sql import (
    LANDED_REVIEWS,
    SCORED_FILES,
    VIOLATIONS,
    by_product,
    deduplicated,
    first_rows,
    mean_score,
    scored,
)

_ARRIVAL = "landed_at, batch_file"

WITHDRAWN_FACTS = f"""
WITH offered AS MATERIALIZED (
    SELECT *, batch_file IN (SELECT batch_file FROM ({FILE_INVENTORY}) WHERE flushed_at IS NULL)
        AS by_hand
    FROM {SCORED_FILES} ANTI JOIN stored_reviews USING (review_id)),
withdrawn AS (
    SELECT review_id, batch_file AS withdrawn_file, product_id AS old_product_id
    FROM {first_rows("offered", "review_id", _ARRIVAL)} WHERE by_hand),
remaining AS {first_rows("(FROM offered WHERE NOT by_hand)", "review_id", _ARRIVAL)},
products AS (
    SELECT product_id AS old_product_id, count(*) AS product_reviews,
        {mean_score()} AS product_avg_sentiment
    FROM (SELECT product_id, sentiment_score FROM stored_reviews
          UNION ALL SELECT product_id, sentiment_score FROM remaining)
    GROUP BY ALL)
SELECT withdrawn.*, if(rating IS NULL, 'removed', 'replaced') AS outcome, batch_file, rating,
    sentiment_score, landed_at AS processed_at, product_reviews, product_avg_sentiment
FROM withdrawn LEFT JOIN remaining USING (review_id) LEFT JOIN products USING (old_product_id)"""

_QUARANTINED = scored(f"(FROM {deduplicated(LANDED_REVIEWS)} WHERE {VIOLATIONS} <> '')")

READMITTED_REVIEWS = f"""
WITH facts AS MATERIALIZED ({FACTS_AFTER_SCORING}),
repaired AS (
    SELECT batch_file, landed_at, review_id, product_id,
        left(coalesce(held.product_name, known.product_name), 200) AS product_name,
        left(held.category, 100) AS category, if(length(user_id) <= 36, user_id, NULL) AS user_id,
        rating, left(review_text_clean, 2000) AS review_text,
        if(length(country) <= 2, country, NULL) AS country, sentiment_score
    FROM {_QUARANTINED} held LEFT JOIN {by_product("facts")} known USING (product_id)),
judged AS (
    SELECT *, length(review_id) > 36 OR product_id IS NULL OR length(product_id) > 10
        OR product_name IS NULL AS is_refused
    FROM repaired)
SELECT batch_file, review_id,
    CASE WHEN is_refused THEN 'refused'
         WHEN review_id IN (SELECT review_id FROM facts)
             OR row_number() OVER (PARTITION BY review_id, is_refused ORDER BY {_ARRIVAL}) > 1
             THEN 'duplicate'
         ELSE 'inserted' END AS outcome,
    product_id, product_name, category, user_id, rating, review_text, country, sentiment_score
FROM judged"""
