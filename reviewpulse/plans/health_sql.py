"""DuckDB reference queries for the ``health`` plans."""

from reviewpulse.plans.shared_sql import VIOLATIONS, date_of, lowercase

FAILURE_CAUSES = r"""
SELECT job_name,
    regexp_replace(regexp_extract(error_message, '^[^\r\n]*'), '\d+', '#', 'g') AS cause,
    count(*) AS n_failures, count(DISTINCT run_id) AS n_runs,
    min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at
FROM (SELECT DISTINCT job_name, run_id, error_message, failed_at FROM job_errors)
GROUP BY ALL"""

REJECTION_RATES = f"""
WITH checked AS (
    SELECT {date_of("landed_at")} AS landed_date, {VIOLATIONS} AS violations,
        count(*) OVER (PARTITION BY landed_date) AS rows_landed
    FROM raw_reviews)
SELECT landed_date, column_name, rows_landed, count(*) AS rows_refused,
    count(*) / rows_landed AS refused_share
FROM (SELECT *, unnest(string_split(violations, ',')) AS column_name FROM checked)
WHERE column_name <> '' GROUP BY landed_date, column_name, rows_landed"""

SPELLING_VARIANTS = rf"""
WITH spellings AS (
    SELECT column_name, spelling, count(*) AS n_reviews,
        regexp_replace(strip_accents({lowercase("spelling")}), '[\s\pZ]', '', 'g') AS folded
    FROM (SELECT 'category' AS column_name, category AS spelling FROM stored_reviews
          UNION ALL SELECT 'country', country FROM stored_reviews)
    WHERE spelling IS NOT NULL GROUP BY column_name, spelling)
SELECT column_name, spelling,
    first_value(spelling) OVER (PARTITION BY column_name, folded ORDER BY n_reviews DESC, spelling)
        AS usual_spelling,
    n_reviews
FROM spellings QUALIFY spelling <> usual_spelling"""
