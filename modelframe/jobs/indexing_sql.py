"""DuckDB reference queries for the indexing jobs, using the hashing embedder."""

from modelframe.jobs.shared_sql import (
    CURRENT_EMAILS,
    INDEX_ENTRIES,
    distinct,
    is_valid_vector,
    token_counts,
)

_RECORDS = distinct("index_records", "record_seq")
_CONTENT_COUNTS = token_counts(CURRENT_EMAILS, "id", "content")
_VECTOR_NORM = "sqrt(list_dot_product(text_vector, text_vector)) AS vector_norm"

GENERATED_SAMPLE_EMAILS = """
    SELECT id, printf('from_email_%d@example.com', id) AS from_email,
           printf('to_email_%d@example.com', id) AS to_email, printf('Title %d', id) AS title,
           printf('Content of the email %d which is longer and more descriptive.', id) AS content
    FROM (SELECT row_number() OVER () AS id FROM emails)"""

EMAIL_EMBEDDING = f"""
    SELECT id, position::INT AS position,
           (n / sqrt(sum(n * n) OVER (PARTITION BY id)))::FLOAT::DOUBLE AS value
    FROM {_CONTENT_COUNTS}"""

INDEX_LIFECYCLE = f"""
    SELECT stage::INT AS stage, stage != 4 AS present,
           CASE WHEN stage != 4 THEN 'id' END AS primary_key,
           CASE WHEN stage != 4 THEN 1024 END AS dimension,
           CASE WHEN stage IN (1, 5) THEN 0
                WHEN stage IN (2, 3) THEN (SELECT count(*) FROM {INDEX_ENTRIES}) END AS row_count
    FROM range(1, 6) AS stages(stage)"""

INDEX_RECORD_CHECK = f"""
    SELECT record_seq, id,
           CASE WHEN id IS NULL THEN 'null_key'
                WHEN text_vector IS NULL THEN 'null_vector'
                WHEN len(text_vector) != 1024 THEN 'wrong_length'
                WHEN list_count(text_vector) != 1024 THEN 'null_element'
                WHEN NOT {is_valid_vector("text_vector")} THEN 'not_finite'
                ELSE 'valid' END AS verdict,
           id BETWEEN -2147483648 AND 2147483647 AS fits_int
    FROM {_RECORDS}"""

INDEX_UPSERT = f"""
    SELECT id, record_seq, from_email, to_email, title, content, {_VECTOR_NORM}
    FROM {INDEX_ENTRIES}"""

INDEX_UPSERT_REPORT = f"""
    SELECT batch_id,
           count(*) FILTER (valid AND arrival = 1) AS inserted,
           count(*) FILTER (valid AND arrival > 1) AS replaced,
           count(*) FILTER (NOT valid) AS refused,
           CASE WHEN bool_and(valid) THEN 'success' WHEN bool_or(valid) THEN 'partial'
                ELSE 'failure' END AS status
    FROM (SELECT *, row_number() OVER (PARTITION BY id, valid ORDER BY record_seq) AS arrival
          FROM (SELECT *, id IS NOT NULL AND {is_valid_vector("text_vector")} AS valid FROM {_RECORDS}))
    GROUP BY batch_id"""

INDEX_UPSERT_STREAM = f"""
    SELECT id, record_seq, batch_id, content, {_VECTOR_NORM} FROM {INDEX_ENTRIES}"""

INDEX_SYNC_STREAM = f"""
    SELECT id, version, title, sqrt(coalesce(sum(n * n), 0)) AS vector_norm
    FROM {CURRENT_EMAILS} LEFT JOIN {_CONTENT_COUNTS} USING (id)
    WHERE content IS NOT NULL GROUP BY ALL"""

INDEX_SYNC_INCREMENTAL = f"""
    WITH earlier AS (
        SELECT * FROM emails WHERE received_at < '2024-03-15'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
            AND NOT deleted AND content IS NOT NULL),
    later AS (SELECT * FROM {CURRENT_EMAILS} WHERE content IS NOT NULL)
    SELECT id, earlier.version AS old_version, later.version AS new_version,
           CASE WHEN earlier.version IS NULL THEN 'insert'
                WHEN later.version IS NULL THEN 'delete'
                WHEN earlier.version = later.version THEN 'unchanged'
                WHEN earlier.content = later.content THEN 'metadata'
                ELSE 'reembed' END AS action
    FROM earlier FULL JOIN later USING (id)"""

INDEX_SOURCE_AUDIT = f"""
    SELECT * FROM (
        SELECT id,
               CASE WHEN version IS NULL THEN 'orphan'
                    WHEN record_seq IS NULL THEN CASE WHEN e.content IS NOT NULL THEN 'missing' END
                    WHEN [e.from_email, e.to_email, e.title, e.content] IS DISTINCT FROM
                         [i.from_email, i.to_email, i.title, i.content] THEN 'stale' END AS finding,
               version, record_seq
        FROM {CURRENT_EMAILS} e FULL JOIN {INDEX_ENTRIES} i USING (id))
    WHERE finding IS NOT NULL"""

INDEX_MODEL_MIGRATION_JOB = f"""
    SELECT id, record_seq,
           CASE WHEN content IS NULL THEN 'no_content' WHEN sent_at < '2024-03-15' THEN 'migrated'
                ELSE 'caught_up' END AS status,
           CASE WHEN content IS NOT NULL THEN 384 END AS dimensions,
           CASE WHEN content IS NOT NULL THEN coalesce(norm, 0) END AS vector_norm
    FROM {INDEX_ENTRIES} LEFT JOIN (
        SELECT id, sqrt(sum(n * n)) AS norm
        FROM {token_counts(INDEX_ENTRIES, "id", "content", 384)} GROUP BY id) USING (id)"""
