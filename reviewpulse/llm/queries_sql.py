"""DuckDB reference SQL for the exact parts of the corpus queries, without hashing the text."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+')"""

# CRC-32 of ``doc_id`` as a decimal string, computed bitwise with the reflected polynomial.
_ID_CRC32_SQL = f"""xor({2**32 - 1}, list_reduce(
    flatten([[(ascii(digit) >> k) & 1 FOR k IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * {0xEDB88320}), {2**32 - 1}))"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
    split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    shingled AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[n : n + 4], ' ')
            FOR n IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles
        FROM split),
    entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
    links AS (
        SELECT a.doc_id, b.doc_id AS other_id
        FROM entries a JOIN entries b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other_id FROM documents
        UNION
        SELECT reached.doc_id, links.other_id
        FROM reached JOIN links ON reached.other_id = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled
JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY ALL) USING (doc_id)"""

# Covers every language-model output column except the neural network's score.
UNIGRAM_SCORES_SQL = f"""
WITH
    tokens AS (
        SELECT doc_id, {_ID_CRC32_SQL} % 7 = 2 AS held_out,
            unnest(list_append({_WORDS_SQL}, '')) AS token
        FROM documents),
    counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n + 1), 0) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out"""
