"""DuckDB SQL fragments shared by the reference queries in the ``*_sql`` modules.

They use window functions and decimals where the library uses aggregates and scaled integers,
so that the two implementations do not share bugs.
"""

REVIEW_COLUMNS = (
    "review_id, product_id, product_name, category, user_id, rating, review_text, country, "
    "raw_timestamp"
)
IS_VALID = "review_id IS NOT NULL AND rating BETWEEN 1 AND 5"
RATING_LABEL = "if(rating > 3, 'Positivo', if(rating < 3, 'Negativo', 'Neutro'))"
FEED_ORDER = "processed_at DESC, event_ts DESC NULLS LAST, review_id"


def lowercase(text: str) -> str:
    """Lowercase ``text``, handling the dotted capital I and final sigma that DuckDB misses."""
    dotted_i_replaced = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '(\pL)Σ($|\PL)', '\1ς\2', 'g'))"


def clean_text(text: str) -> str:
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x{85}]+"
    stripped = (
        f"regexp_replace({lowercase(text)}, '^{whitespace}|{whitespace}$', '', 'g')"
    )
    return rf"coalesce(regexp_replace({stripped}, '[^\pL\pN_.,!?]+', ' ', 'g'), '')"


def tokens(text: str) -> str:
    words = f"string_split(coalesce({text}, ''), ' ')"
    return f"[trim(w, '.,!?_') FOR w IN {words} IF trim(w, '.,!?_') <> '']"


def parse_timestamp(text: str) -> str:
    trimmed = rf"regexp_replace({text}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"
    offset = r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)"
    pattern = rf"\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?{offset}?)?"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%' THEN
        if(regexp_matches({trimmed}, '[+-]\d\d:\d\d$'), try_cast({trimmed} AS TIMESTAMPTZ),
           try_cast({trimmed} AS TIMESTAMP) AT TIME ZONE 'UTC') END"""


def truncate_timestamp(unit: str, timestamp: str) -> str:
    return f"(date_trunc('{unit}', {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def date_of(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def _mean(scaled_value: str, scale: int, over: str) -> str:
    total = f"sum({scaled_value}) {over}"
    count = f"count({scaled_value}) {over}"
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::DOUBLE / {scale}"


def mean_score(over: str = "") -> str:
    return _mean("(sentiment_score::DECIMAL(9, 4) * 10000)::BIGINT", 10_000, over)


def mean_rating(over: str = "") -> str:
    return _mean("rating * 100", 100, over)


VIOLATIONS = f"""concat_ws(',',
    if(review_id IS NULL OR length(review_id) > 36, 'review_id', NULL),
    if(product_id IS NULL OR length(product_id) > 10, 'product_id', NULL),
    if(product_name IS NULL OR length(product_name) > 200, 'product_name', NULL),
    if(length(category) > 100, 'category', NULL),
    if(length(user_id) > 36, 'user_id', NULL),
    if(rating IS NULL OR rating NOT BETWEEN 1 AND 5, 'rating', NULL),
    if(length({clean_text("review_text")}) > 2000, 'review_text', NULL),
    if(length(country) > 2, 'country', NULL))"""


def is_json(text: str) -> str:
    """Check for strict JSON; DuckDB's ``json_valid`` allows trailing commas, NaN and Infinity."""
    strings_masked = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    nonstandard_pattern = r"(?i),\s*[\]}]|nan|inf"
    return f"(json_valid({text}) AND NOT regexp_matches({strings_masked}, '{nonstandard_pattern}'))"


def json_type_name(value: str) -> str:
    return f"""CASE json_type({value}) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END"""


def extract_review_fields(value: str) -> str:
    def extract_string(field: str) -> str:
        return f"json_extract_string({value}, '$.{field}')"

    is_integer = f"json_type({value}, '$.rating') IN ('BIGINT', 'UBIGINT')"
    return f"""{extract_string("review_id")} AS review_id, {extract_string("product_id")} AS product_id,
        {extract_string("product_name")} AS product_name, {extract_string("category")} AS category,
        {extract_string("user_id")} AS user_id,
        if({is_integer}, try_cast({extract_string("rating")} AS INTEGER), NULL) AS rating,
        {extract_string("review_text")} AS review_text, {extract_string("country")} AS country,
        {extract_string("timestamp")} AS raw_timestamp"""


def parse_review_lines(lines: str) -> str:
    """Parse each JSON ``line`` into review rows, preserving the other input columns."""
    return f"""(
    WITH parsed AS (
        SELECT * EXCLUDE (line), if({is_json("line")}, line, '{{}}')::JSON AS value
        FROM {lines} WHERE trim(line, ' ' || chr(9)) <> ''),
    elements AS (
        SELECT * EXCLUDE (value), unnest(CASE
            WHEN json_type(value) = 'OBJECT' THEN [value]
            WHEN json_type(value) = 'ARRAY'
                AND [t FOR t IN json_type(value, '$[*]') IF t <> 'OBJECT'] = []
                THEN json_extract(value, '$[*]')
            ELSE ['{{}}'::JSON] END) AS element
        FROM parsed)
    SELECT {extract_review_fields("element")}, * EXCLUDE (element) FROM elements)"""


def first_rows(relation: str, partition_by: str, order_by: str) -> str:
    row_number = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"(SELECT * FROM {relation} QUALIFY {row_number} = 1)"


def with_event_time(reviews: str) -> str:
    return f"(SELECT *, {parse_timestamp('raw_timestamp')} AS event_ts FROM {reviews})"


def deduplicated(reviews: str) -> str:
    valid = f"(SELECT * FROM {with_event_time(reviews)} WHERE {IS_VALID})"
    return first_rows(
        valid, "batch_file, review_id", f"event_ts, {REVIEW_COLUMNS}, landed_at"
    )


def storable(reviews: str) -> str:
    return f"(SELECT * FROM {deduplicated(reviews)} WHERE {VIOLATIONS} = '')"


def token_values(texts: str, lexicon: str) -> str:
    """Compute the adjusted ``value`` of each valence ``token`` in each distinct ``text``."""

    def apply_modifier(distance: int, decay: str) -> str:
        return f"""CASE kind{distance}
            WHEN 'booster' THEN value + if(value < 0, -weight{distance}, weight{distance}) * {decay}
            WHEN 'negator' THEN value * -0.74 ELSE value END::DECIMAL(24, 10) AS value"""

    lag_columns = ", ".join(
        f"lag(kind, {n}) OVER w AS kind{n}, lag(weight, {n}) OVER w AS weight{n}"
        for n in (1, 2, 3)
    )
    return f"""(
    WITH words AS (
        SELECT text, unnest(words) AS token, generate_subscripts(words, 1) AS place
        FROM (SELECT md5(text) AS text, {tokens("text")} AS words
              FROM (SELECT DISTINCT text FROM {texts}))),
    context AS (
        SELECT text, token, place, kind, weight::DECIMAL(24, 10) AS value, {lag_columns},
            min(place) FILTER (kind = 'contrast') OVER (PARTITION BY text) AS contrast_at
        FROM words LEFT JOIN {lexicon} USING (token)
        WINDOW w AS (PARTITION BY text ORDER BY place)),
    one_back AS (SELECT * REPLACE ({apply_modifier(1, "1")}) FROM context WHERE kind = 'valence'),
    two_back AS (SELECT * REPLACE ({apply_modifier(2, "0.95")}) FROM one_back),
    three_back AS (SELECT * REPLACE ({apply_modifier(3, "0.9")}) FROM two_back)
    SELECT text AS text_md5, token,
        value * CASE WHEN place < contrast_at THEN 0.5 WHEN place > contrast_at THEN 1.5 ELSE 1 END
            AS value
    FROM three_back)"""


def scored(reviews: str, lexicon: str = "sentiment_lexicon", clean: bool = True) -> str:
    """Add ``review_text_clean``, ``sentiment_score`` and ``sentiment_label`` to ``reviews``."""
    values = token_values("(SELECT review_text_clean AS text FROM clean)", lexicon)
    text = clean_text("review_text") if clean else "review_text"
    return f"""(
    WITH clean AS MATERIALIZED (SELECT *, {text} AS review_text_clean FROM {reviews}),
    totals AS (SELECT text_md5, sum(value) AS total FROM {values} GROUP BY ALL),
    marked AS (
        SELECT clean.*, coalesce(total, 0) AS total,
            len(string_split(review_text_clean, '!')) - 1 AS bangs,
            len(string_split(review_text_clean, '?')) - 1 AS asks
        FROM clean LEFT JOIN totals ON text_md5 = md5(review_text_clean)),
    emphasised AS (
        SELECT * EXCLUDE (total, bangs, asks), (total + sign(total) * (least(bangs, 4) * 0.292
            + CASE WHEN asks > 3 THEN 0.96 WHEN asks > 1 THEN asks * 0.18 ELSE 0 END))::DOUBLE AS x
        FROM marked)
    SELECT * EXCLUDE (x), round(x / sqrt(x * x + 15), 4) + 0.0 AS sentiment_score,
        CASE WHEN sentiment_score >= 0.05 THEN 'Positivo'
             WHEN sentiment_score <= -0.05 THEN 'Negativo' ELSE 'Neutro' END AS sentiment_label
    FROM emphasised)"""


LABEL_COUNTS = """count(*) FILTER (sentiment_label = 'Positivo') AS positivos,
    count(*) FILTER (sentiment_label = 'Neutro') AS neutros,
    count(*) FILTER (sentiment_label = 'Negativo') AS negativos"""
PRODUCT_AGGREGATES = f"""count(*) AS total_reviews, {mean_rating()} AS avg_rating,
    {mean_score()} AS avg_sentiment, {LABEL_COUNTS}, max(processed_at) AS last_updated"""


def by_product(facts: str) -> str:
    return f"""(
    SELECT product_id, newest.name AS product_name, newest.category AS category, {PRODUCT_AGGREGATES}
    FROM (SELECT * EXCLUDE (product_name, category),
              first_value({{name: product_name, category: category}})
                  OVER (PARTITION BY product_id ORDER BY {FEED_ORDER}) AS newest
          FROM {facts})
    GROUP BY ALL)"""


def by_hour(facts: str) -> str:
    return f"""(
    SELECT {truncate_timestamp("hour", "event_ts")} AS hour_bucket, category, count(*) AS num_reviews,
        {mean_score()} AS avg_sentiment, {mean_rating()} AS avg_rating
    FROM {facts} GROUP BY ALL)"""


def stored_hours(facts: str) -> str:
    has_key = "hour_bucket IS NOT NULL AND category IS NOT NULL"
    return f"(SELECT * FROM {by_hour(facts)} WHERE {has_key})"


def by_country(facts: str) -> str:
    return f"""(
    SELECT country, count(*) AS total_reviews, {mean_score()} AS avg_sentiment
    FROM {facts} GROUP BY ALL)"""


VALIDATED_MESSAGES = f"""(
    SELECT *, try(decode(body)) AS text,
        CASE WHEN text IS NULL THEN 'bad_utf8' WHEN {is_json("text")} THEN 'accepted'
             ELSE 'bad_json' END AS verdict
    FROM review_messages)"""

ACCEPTED_MESSAGES = f"""(
    SELECT message_id, received_at, if(verdict = 'accepted', text, NULL)::JSON AS message
    FROM {VALIDATED_MESSAGES} WHERE verdict = 'accepted')"""

LANDED_REVIEWS = parse_review_lines(r"""(SELECT batch_file, landed_at,
             unnest(regexp_split_to_array(file_text, '\r\n|\r|\n')) AS line
         FROM landed_files)""")

SCORED_FILES = scored(storable(LANDED_REVIEWS))

# Fact rows produced by loading the landed files into an empty store.
LANDED_FACTS = f"""(
    SELECT *, landed_at AS processed_at
    FROM {first_rows(SCORED_FILES, "review_id", "landed_at, batch_file")})"""

# Fact rows produced by loading the parsed batches into an empty store, before scoring.
FIRST_RAW_REVIEWS = f"""(
    SELECT *, landed_at AS processed_at
    FROM {first_rows(storable("raw_reviews"), "review_id", "landed_at, batch_file")})"""

STORED_WORDS = (
    f"(SELECT *, unnest({tokens('review_text')}) AS token FROM stored_reviews)"
)

CURRENT_PRODUCTS = f"""(
    SELECT * FROM {by_product("stored_reviews")}
    UNION ALL
    SELECT * REPLACE (avg_rating::DOUBLE AS avg_rating)
    FROM stale_product_summary ANTI JOIN stored_reviews USING (product_id))"""
