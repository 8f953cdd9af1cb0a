"""DuckDB reference queries for the ``messages`` plans."""

from reviewpulse.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    VALIDATED_MESSAGES,
    json_type_name,
    extract_review_fields,
)

MESSAGE_VERDICTS = f"""
SELECT message_id, verdict, octet_length(body) AS size_bytes FROM {VALIDATED_MESSAGES}"""

DECODED_MESSAGES = f"""
SELECT message_id, received_at, {extract_review_fields("message")}
FROM {ACCEPTED_MESSAGES} WHERE json_type(message) = 'OBJECT'"""

MEMBER_PROFILE = f"""
SELECT member.key AS member_name, {json_type_name("member.value")} AS json_type,
    member.key IN ('review_id', 'product_id', 'product_name', 'category', 'user_id', 'rating',
                   'review_text', 'country', 'timestamp') AS in_schema,
    count(*) AS n_messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT * FROM {ACCEPTED_MESSAGES} WHERE json_type(message) = 'OBJECT'),
    LATERAL json_each(message) AS member
GROUP BY ALL"""

MESSAGE_BATCHES = f"""
WITH numbered AS (
    SELECT *, floor(epoch_us(received_at) / 30000000)::BIGINT AS tick,
        row_number() OVER (PARTITION BY tick ORDER BY received_at, message_id) - 1 AS place
    FROM {ACCEPTED_MESSAGES}),
batches AS (
    SELECT arg_min(message_id, place) AS first_message_id,
        arg_max(message_id, place) AS last_message_id, count(*) AS n_messages,
        if(count(*) = 100, 'size', 'timeout') AS flush_cause,
        if(count(*) = 100, max(received_at), to_timestamp((tick + 1) * 30)) AS flushed_at
    FROM numbered GROUP BY tick, place // 100)
SELECT *, printf('batch_%s_%04d.jsonl',
    strftime(flushed_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S'), n_messages) AS batch_file
FROM batches"""

LANDED_LINES = f"""
SELECT {json_type_name("message")} AS json_type,
    if(json_type(message) = 'OBJECT', len(json_keys(message)), NULL)::INTEGER AS n_members,
    if(json_type(message, '$.review_id') = 'VARCHAR', message ->> '$.review_id', NULL) AS review_id,
    if(json_type(message, '$.review_text') = 'VARCHAR', message ->> '$.review_text', NULL)
        AS review_text
FROM {ACCEPTED_MESSAGES}"""
