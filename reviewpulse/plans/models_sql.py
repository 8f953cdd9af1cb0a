"""DuckDB reference queries for the ``models`` plans that have exact results."""

from reviewpulse.plans.shared_sql import STORED_WORDS

_BIAS_ITERATIONS = ",".join(
    f"""
products{n} AS MATERIALIZED (
    SELECT product_id, sum(residual - coalesce(bias, 0)) / (count(*) + 5) AS bias
    FROM rated LEFT JOIN users{n - 1} USING (user_id) GROUP BY ALL),
users{n} AS MATERIALIZED (
    SELECT user_id, sum(residual - bias) / (count(*) + 5) AS bias
    FROM rated JOIN products{n} USING (product_id) GROUP BY ALL)"""
    for n in range(1, 11)
)

DEBIASED_RATINGS = f"""
WITH rated AS MATERIALIZED (
    SELECT product_id, user_id, rating, avg(rating) OVER () AS overall, rating - overall AS residual
    FROM stored_reviews),
users0 AS (SELECT DISTINCT user_id, 0.0::DOUBLE AS bias FROM rated), {_BIAS_ITERATIONS}
SELECT product_id, count(*) AS total_reviews, avg(rating) AS mean_rating,
    max(overall + bias) AS adjusted_rating
FROM rated JOIN products10 USING (product_id) GROUP BY ALL"""

_PROPAGATION_ITERATIONS = ",".join(
    f"""
reviews{n} AS MATERIALIZED (
    SELECT review_id, avg(coalesce(weight, value)) AS value
    FROM words LEFT JOIN unknown{n - 1} USING (token) GROUP BY ALL),
unknown{n} AS MATERIALIZED (
    SELECT token, count(*) AS n_reviews, avg(value) AS value
    FROM words JOIN reviews{n} USING (review_id) WHERE weight IS NULL GROUP BY ALL)"""
    for n in range(1, 6)
)

SUGGESTED_WEIGHTS = f"""
WITH words AS MATERIALIZED (
    SELECT DISTINCT review_id, token, weight::DOUBLE AS weight
    FROM {STORED_WORDS} LEFT JOIN sentiment_lexicon USING (token)
    WHERE kind IS NULL OR kind = 'valence'),
unknown0 AS (SELECT DISTINCT token, 0.0::DOUBLE AS value FROM words), {_PROPAGATION_ITERATIONS}
SELECT token, n_reviews, value AS suggested_weight FROM unknown5"""
