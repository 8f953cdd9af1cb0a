"""DuckDB reference queries for the ``dashboard`` plans."""

from reviewpulse.plans.shared_sql import (
    CURRENT_PRODUCTS,
    FEED_ORDER,
    FIRST_RAW_REVIEWS,
    by_country,
    by_product,
    date_of,
    mean_rating,
    mean_score,
    scored,
)

_BY_VOLUME = "row_number() OVER (ORDER BY total_reviews DESC, product_id) AS rank_no"

PRODUCT_RANKING = f"SELECT {_BY_VOLUME}, * FROM {by_product(scored(FIRST_RAW_REVIEWS))}"

COUNTRY_RANKING = f"""
SELECT row_number() OVER (ORDER BY total_reviews DESC, country NULLS LAST) AS rank_no, *
FROM {by_country("stored_reviews")}"""

TOP_PRODUCTS = f"""
SELECT {_BY_VOLUME}, product_id, product_name, total_reviews, avg_sentiment
FROM {CURRENT_PRODUCTS} QUALIFY rank_no <= 8"""

LABEL_BREAKDOWN = f"""
SELECT {_BY_VOLUME}, product_id, product_name, positivos AS positive, neutros AS neutral,
    negativos AS negative, total_reviews
FROM {CURRENT_PRODUCTS} QUALIFY rank_no <= 10"""

RECENT_FEED = f"""
SELECT row_number() OVER (ORDER BY {FEED_ORDER}) AS rank_no, review_id, product_name, category,
    rating, sentiment_score, sentiment_label, country, event_ts
FROM stored_reviews QUALIFY rank_no <= 200"""

FEED_DISPLAY = f"""
SELECT product_name AS "Producto", rating AS "Rating", sentiment_label AS "Sentimiento",
    sentiment_score AS "Score", country AS "País"
FROM ({RECENT_FEED}) ORDER BY rank_no"""

FEED_LABELS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, sentiment_label) AS rank_no, sentiment_label,
    count(*) AS n_reviews
FROM ({RECENT_FEED}) WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label"""

KPIS = f"""
WITH products AS {CURRENT_PRODUCTS}
SELECT (SELECT coalesce(sum(total_reviews), 0)::BIGINT FROM products) AS total_reviews,
    coalesce(avg(sentiment_score), 0) AS avg_sentiment,
    coalesce(100 * count(*) FILTER (sentiment_label = 'Positivo') / nullif(count(*), 0), 0)
        AS pct_positive,
    (SELECT count(*) FROM products) AS n_products
FROM ({RECENT_FEED})"""

CATEGORY_COUNTRY_ROLLUP = f"""
SELECT ['category_country', 'category', 'country', 'all'][grouping(category, country) + 1] AS grain,
    category, country, count(*) AS n_reviews, {mean_score()} AS avg_sentiment,
    {mean_rating()} AS avg_rating
FROM stored_reviews GROUP BY CUBE (category, country)"""

WORST_PRODUCTS = f"""
WITH groups AS (
    SELECT category, product_id, count(*) AS n_scored, {mean_score()} AS avg_sentiment
    FROM stored_reviews WHERE category IS NOT NULL AND sentiment_score IS NOT NULL
    GROUP BY ALL HAVING n_scored >= 5)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY avg_sentiment, n_scored DESC, product_id)
        AS rank_no,
    product_id, n_scored, avg_sentiment
FROM groups QUALIFY rank_no <= 5"""

ROLLING_SENTIMENT = f"""
SELECT DISTINCT product_id, event_date,
    count(*) OVER (PARTITION BY product_id, event_date) AS n_reviews,
    count(*) OVER week AS n_reviews_7d, {mean_score("OVER week")} AS avg_sentiment_7d,
    {mean_rating("OVER week")} AS avg_rating_7d
FROM (SELECT *, {date_of("event_ts")} AS event_date FROM stored_reviews WHERE event_ts IS NOT NULL)
WINDOW week AS (PARTITION BY product_id ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)"""

WEEKLY_DROPS = f"""
WITH weeks AS (
    SELECT product_id, date_trunc('week', {date_of("event_ts")})::DATE AS week_start,
        count(*) AS n_scored, ({mean_score()})::DECIMAL(9, 4) AS mean
    FROM stored_reviews WHERE event_ts IS NOT NULL AND sentiment_score IS NOT NULL
    GROUP BY ALL HAVING n_scored >= 5)
SELECT now.product_id, now.week_start, now.n_scored, now.mean::DOUBLE AS avg_sentiment,
    was.n_scored AS previous_n_scored, was.mean::DOUBLE AS previous_avg_sentiment,
    (was.mean - now.mean)::DOUBLE AS sentiment_drop
FROM weeks AS now
JOIN weeks AS was ON was.product_id = now.product_id AND was.week_start = now.week_start - 7
WHERE was.mean - now.mean >= 0.2"""

NAME_HISTORY = """
WITH marked AS (
    SELECT *, (product_name, category) IS DISTINCT FROM lag((product_name, category))
        OVER (PARTITION BY product_id ORDER BY event_ts, review_id) AS is_new
    FROM stored_reviews WHERE event_ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (is_new)
        OVER (PARTITION BY product_id ORDER BY event_ts, review_id) AS version_no
    FROM marked)
SELECT product_id, version_no, product_name, category, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to,
    count(*) AS n_reviews
FROM numbered GROUP BY product_id, version_no, product_name, category"""
