"""DuckDB reference queries for the ``sentiment`` plans."""

from reviewpulse.plans.shared_sql import (
    FIRST_RAW_REVIEWS,
    RATING_LABEL,
    STORED_WORDS,
    deduplicated,
    lowercase,
    mean_rating,
    mean_score,
    scored,
    token_values,
    tokens,
)

REVIEW_SCORES = f"""
SELECT review_id, batch_file, review_text_clean, sentiment_score, sentiment_label
FROM {scored("raw_reviews")}"""

DOCUMENT_SCORES = f"""
WITH results AS MATERIALIZED {scored("(SELECT doc_id, text AS review_text FROM documents)")},
counts AS (
    SELECT doc_id, count(*) AS n_tokens, count(*) FILTER (kind = 'valence') AS n_valence
    FROM (SELECT doc_id, unnest({tokens("review_text_clean")}) AS token FROM results)
    LEFT JOIN sentiment_lexicon USING (token) GROUP BY ALL)
SELECT doc_id, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_valence, 0) AS n_valence,
    sentiment_score, sentiment_label
FROM results LEFT JOIN counts USING (doc_id)"""

BATCH_LABELS = f"""
SELECT batch_file, sentiment_label, count(*) AS n_reviews
FROM {scored(deduplicated("raw_reviews"))} GROUP BY ALL"""

BATCH_CATEGORIES = f"""
SELECT batch_file, category, count(*) AS total, {mean_score()} AS avg_sentiment,
    {mean_rating()} AS avg_rating
FROM {scored(deduplicated("raw_reviews"))} GROUP BY ALL"""

CONTRADICTIONS = f"""
SELECT review_id, product_id, rating, review_text_clean, sentiment_score, sentiment_label
FROM {scored(FIRST_RAW_REVIEWS)}
WHERE rating > 3 AND sentiment_label = 'Negativo' OR rating < 3 AND sentiment_label = 'Positivo'"""

RATING_LABEL_AGREEMENT = f"""
SELECT category, rating, sentiment_label, count(*) AS n_reviews,
    count(*) / sum(count(*)) OVER (PARTITION BY category, rating) AS share_of_rating,
    sentiment_label IS NOT DISTINCT FROM {RATING_LABEL} AS agrees
FROM stored_reviews GROUP BY category, rating, sentiment_label"""

THRESHOLD_SWEEP = f"""
WITH thresholds AS (SELECT range::INTEGER AS threshold_pct FROM range(5, 100, 5)),
labelled AS (
    SELECT threshold_pct, rating, try_cast(sentiment_score AS DECIMAL(9, 4)) * 100 AS pct,
        CASE WHEN rating IS NULL THEN NULL WHEN pct >= threshold_pct THEN 'Positivo'
             WHEN pct <= -threshold_pct THEN 'Negativo' ELSE 'Neutro' END AS label
    FROM thresholds LEFT JOIN stored_reviews ON true)
SELECT threshold_pct, count(*) FILTER (label = 'Positivo') AS n_positive,
    count(*) FILTER (label = 'Neutro') AS n_neutral,
    count(*) FILTER (label = 'Negativo') AS n_negative,
    count(*) FILTER (label = {RATING_LABEL}) AS n_agree
FROM labelled GROUP BY ALL"""

MERGED_LEXICON = rf"""
WITH lines AS (
    SELECT line_no, string_split(line, chr(9)) AS fields,
        {lowercase("trim(fields[1], ' ')")} AS token, trim(fields[2], ' ') AS written
    FROM lexicon_upload),
uploaded AS (
    SELECT token, arg_max(written, line_no)::DOUBLE + 0.0 AS new_weight FROM lines
    WHERE token <> '' AND token NOT LIKE '#%' AND regexp_full_match(written, '-?\d+(\.\d{{1,3}})?')
        AND abs(try_cast(written AS DOUBLE)) <= 4
    GROUP BY ALL),
merged AS (
    SELECT *, new_weight IS NOT NULL AND coalesce(kind = 'valence', true) AS from_upload
    FROM sentiment_lexicon FULL JOIN uploaded USING (token))
SELECT token, coalesce(kind, 'valence') AS kind,
    if(from_upload, new_weight, weight::DOUBLE) AS weight, from_upload
FROM merged"""

_TEXTS = "(SELECT review_id, rating, review_text FROM stored_reviews)"
_NEW_LEXICON = (
    f"(SELECT token, kind, weight::DECIMAL(4, 3) AS weight FROM ({MERGED_LEXICON}))"
)

LEXICON_CHANGE_IMPACT = f"""
SELECT was.rating, was.sentiment_label AS label_before, will.sentiment_label AS label_after,
    count(*) AS n_reviews,
    count(*) FILTER (was.sentiment_score <> will.sentiment_score) AS n_score_changed
FROM {scored(_TEXTS)} AS was JOIN {scored(_TEXTS, _NEW_LEXICON)} AS will USING (review_id)
GROUP BY ALL"""

LEXICON_COVERAGE = f"""
WITH counts AS (
    SELECT review_id, count(*) AS words, count(*) FILTER (kind = 'valence') AS known
    FROM {STORED_WORDS} LEFT JOIN sentiment_lexicon USING (token) GROUP BY ALL)
SELECT country, count(*) AS n_reviews, coalesce(sum(words), 0)::BIGINT AS n_tokens,
    coalesce(sum(known), 0)::BIGINT AS n_valence,
    count(*) FILTER (coalesce(known, 0) = 0) AS n_uncovered,
    n_uncovered / n_reviews AS uncovered_share
FROM stored_reviews LEFT JOIN counts USING (review_id) GROUP BY country"""

MISSING_TERMS = f"""
SELECT token, count(*) AS n_reviews, sum(times)::BIGINT AS n_occurrences,
    {mean_rating()} AS avg_rating
FROM (SELECT token, review_id, rating, count(*) AS times FROM {STORED_WORDS} GROUP BY ALL)
ANTI JOIN sentiment_lexicon USING (token)
GROUP BY token HAVING n_reviews >= 5"""

PRODUCT_TERMS = f"""
WITH totals AS (
    SELECT product_id, token, sum(value) AS total, count(*) AS n_occurrences
    FROM stored_reviews
    JOIN {token_values("(SELECT review_text AS text FROM stored_reviews)", "sentiment_lexicon")}
        ON text_md5 = md5(review_text)
    GROUP BY ALL HAVING total <> 0)
SELECT product_id, if(total > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY product_id, direction ORDER BY abs(total) DESC, token)
        AS rank_no,
    token, total::DOUBLE AS total_value, n_occurrences
FROM totals QUALIFY rank_no <= 3"""

_SENTENCES = """(
    SELECT review_id, product_id,
        unnest(regexp_extract_all(review_text, '[^.!?]*[.!?]+|[^.!?]+')) AS review_text
    FROM stored_reviews)"""

ASPECT_SENTIMENT = f"""
WITH split AS (
    SELECT *, {tokens("review_text")} AS words FROM {scored(_SENTENCES, clean=False)}),
mentions AS (
    SELECT *, unnest(list_distinct([
        words[n + 1] FOR n IN range(1, len(words)) IF words[n] IN ('el', 'la', 'los', 'las', 'the')
    ])) AS aspect
    FROM split)
SELECT product_id, aspect, count(DISTINCT review_id) AS n_reviews, count(*) AS n_sentences,
    count(*) FILTER (sentiment_label = 'Positivo') AS n_positive,
    count(*) FILTER (sentiment_label = 'Negativo') AS n_negative, {mean_score()} AS avg_sentiment
FROM mentions ANTI JOIN sentiment_lexicon ON aspect = token
GROUP BY ALL"""
