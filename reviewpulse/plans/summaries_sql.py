"""DuckDB reference queries for the ``summaries`` plans."""

from reviewpulse.plans.shared_sql import (
    CURRENT_PRODUCTS,
    PRODUCT_AGGREGATES,
    by_country,
    by_hour,
    by_product,
    stored_hours,
)

_FRESH_PRODUCTS = by_product("stored_reviews")
_FRESH_HOURS = stored_hours("stored_reviews")
_FRESH_COUNTRIES = (
    f"(SELECT * FROM {by_country('stored_reviews')} WHERE country IS NOT NULL)"
)


def _union_summaries(products: str, hours: str, countries: str) -> str:
    return f"""
SELECT 'product' AS summary_name, product_id AS group_key, NULL::TIMESTAMPTZ AS hour_bucket,
    total_reviews AS n_reviews, avg_sentiment, avg_rating FROM ({products})
UNION ALL
SELECT 'hour', category, hour_bucket, num_reviews, avg_sentiment, avg_rating FROM ({hours})
UNION ALL
SELECT 'country', country, NULL, total_reviews, avg_sentiment, NULL FROM ({countries})"""


PRODUCTS_BY_NAME = f"""
SELECT product_id, product_name, category, {PRODUCT_AGGREGATES} FROM stored_reviews GROUP BY ALL"""

TIMELINE = f"SELECT * FROM {by_hour('stored_reviews')} ORDER BY hour_bucket, category"

REFRESHED_PRODUCTS = f"SELECT * FROM {CURRENT_PRODUCTS}"

REFRESHED_PRODUCT_METRICS = f"""
SELECT now.* REPLACE (
    if(was.product_id IS NULL, now.product_name, was.product_name) AS product_name,
    if(was.product_id IS NULL, now.category, was.category) AS category)
FROM {CURRENT_PRODUCTS} AS now
LEFT JOIN stale_product_summary AS was ON was.product_id = now.product_id"""

REFRESHED_COUNTRIES = f"""
SELECT * FROM {_FRESH_COUNTRIES}
UNION ALL
SELECT * FROM stale_country_summary ANTI JOIN stored_reviews USING (country)"""

REFRESHED_HOURS = f"""
SELECT * FROM {_FRESH_HOURS}
UNION ALL
SELECT hour_bucket, category, num_reviews, avg_sentiment, avg_rating::DOUBLE
FROM stale_hourly_summary WHERE NOT EXISTS (SELECT * FROM stored_reviews)"""

REFRESHED_SUMMARIES = _union_summaries(
    REFRESHED_PRODUCTS, REFRESHED_HOURS, REFRESHED_COUNTRIES
)

FRESH_SUMMARIES = _union_summaries(_FRESH_PRODUCTS, _FRESH_HOURS, _FRESH_COUNTRIES)

PRODUCT_AUDIT = f"""
WITH compared AS (
    SELECT product_id, s.total_reviews AS summary_reviews,
        coalesce(f.total_reviews, 0) AS fact_reviews,
        concat_ws(',',
            if(s.product_name <> f.product_name, 'product_name', NULL),
            if(s.category IS DISTINCT FROM f.category, 'category', NULL),
            if(s.total_reviews <> f.total_reviews, 'total_reviews', NULL),
            if(s.avg_rating IS DISTINCT FROM f.avg_rating::DECIMAL(4, 2), 'avg_rating', NULL),
            if(round(s.avg_sentiment, 4) IS DISTINCT FROM f.avg_sentiment, 'avg_sentiment', NULL),
            if(s.positivos <> f.positivos, 'positivos', NULL),
            if(s.neutros <> f.neutros, 'neutros', NULL),
            if(s.negativos <> f.negativos, 'negativos', NULL),
            if(s.last_updated IS DISTINCT FROM f.last_updated, 'last_updated', NULL)) AS unequal
    FROM stale_product_summary AS s FULL JOIN {_FRESH_PRODUCTS} AS f USING (product_id))
SELECT product_id,
    CASE WHEN summary_reviews IS NULL THEN 'missing' WHEN fact_reviews = 0 THEN 'orphan'
         WHEN unequal <> '' THEN 'different' ELSE 'equal' END AS finding,
    summary_reviews, fact_reviews, if(finding = 'different', unequal, NULL) AS differing_columns
FROM compared"""
