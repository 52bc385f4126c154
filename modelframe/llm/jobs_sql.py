"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]) AS shingles
    FROM words),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY here, there, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, there FROM reached JOIN links ON other = here)
SELECT doc_id, len(shingles)::BIGINT AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

TRAINING_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL),
chats AS (
    SELECT conv_id, list([role, text] ORDER BY turn NULLS FIRST, role, text) AS said
    FROM turns GROUP BY conv_id),
different AS (SELECT said, min(conv_id) AS conv_id, count(*) AS n_copies FROM chats GROUP BY said),
maximal AS (
    SELECT a.conv_id, a.n_copies FROM different a ANTI JOIN different b
    ON a.said[1] = b.said[1] AND len(b.said) > len(a.said) AND b.said[:len(a.said)] = a.said)
SELECT conv_id, greatest(turn, 0) // 1024 AS part, count(*) AS n_turns, n_copies,
    string_agg(
        '<|im_start|>' || replace(replace(role || chr(10) || text,
            '<|im_start|>', '< |im_start|>'), '<|im_end|>', '< |im_end|>')
            || '<|im_end|>' || chr(10),
        '' ORDER BY turn NULLS FIRST, role, text) AS text
FROM turns JOIN maximal USING (conv_id) GROUP BY ALL
"""
