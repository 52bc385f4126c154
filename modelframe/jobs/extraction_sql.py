"""DuckDB reference queries for the extraction jobs when run with their stub models."""

from modelframe.jobs.shared_sql import (
    ADDRESS,
    AGENT_REQUESTS,
    CURRENT_EMAILS,
    question,
    token_counts,
    words,
)


def _extract_address(text: str) -> str:
    return f"nullif(regexp_extract({text}, {ADDRESS}), '')"


def _extract_address_json(text: str) -> str:
    return f"""CASE WHEN {text} IS NOT NULL
        THEN coalesce('{{"email":"' || {_extract_address(text)} || '"}}', '{{}}') END"""


EMAIL_EXTRACTION_JOB = f"""
    SELECT id, version, {_extract_address_json("content")} AS json, {_extract_address("content")} AS email
    FROM emails"""

CUSTOM_EXTRACTION_JOB = rf"""
    SELECT id,
           CASE WHEN lead IS NULL THEN 'no_text' WHEN length(lead) > 200 THEN 'mismatch'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN lead END AS summary,
           CASE WHEN status = 'ok' AND paid != ''
                THEN {{'currency': paid[:3], 'amount': paid[5:]::DOUBLE}} END AS payment
    FROM (SELECT id, regexp_extract(content, '^[^.?!]*') AS lead,
                 regexp_extract(content, '[A-Z]{{3}} [0-9]{{1,9}}\.[0-9]{{2}}') AS paid
          FROM {CURRENT_EMAILS})"""

EXTRACT_TYPED_FIELDS = rf"""
    SELECT id,
           regexp_extract_all(content, {ADDRESS}) AS addresses,
           try_cast(regexp_extract(content, 'TKT-([0-9]{{6}})', 1) AS INT) AS ticket,
           try_cast(regexp_extract(content, 'EUR ([0-9]{{1,9}}\.[0-9]{{2}})', 1)
                    AS DECIMAL(11, 2)) AS amount,
           try_cast(regexp_extract(content, 'Due ([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)
                    AS DATE) AS due
    FROM {CURRENT_EMAILS}"""

EXTRACTION_RESUME = f"""
    SELECT DISTINCT id, version, {_extract_address("content")} AS email,
           CASE WHEN content IS NULL THEN NULL
                WHEN min(received_at) OVER (PARTITION BY content) < '2024-03-22' THEN 1
                ELSE 2 END AS answered_in
    FROM emails"""

EXTRACTION_STREAM = f"""
    SELECT DISTINCT id, version, changed_at, {_extract_address_json("content")} AS json
    FROM emails WHERE NOT deleted AND content IS NOT NULL"""

MODEL_CALL_IN_SQL = f"""
    SELECT doc_id, regexp_extract(text, {ADDRESS}) AS plain, {_extract_address_json("text")} AS json,
           CASE WHEN text IS NOT NULL THEN 1024 END AS dimensions,
           CASE WHEN text IS NOT NULL THEN coalesce(norm, 0) END AS vector_norm
    FROM documents LEFT JOIN (
        SELECT doc_id, sqrt(sum(n * n)) AS norm
        FROM {token_counts("documents", "doc_id", "text")} GROUP BY doc_id) USING (doc_id)"""

INFERENCE_WITH_RETRIES = f"""
    SELECT doc_id,
           CASE WHEN text IS NULL THEN 'skipped' WHEN faults < 3 THEN 'ok' ELSE 'failed' END
               AS status,
           CASE WHEN text IS NULL THEN 0 ELSE least(faults + 1, 3) END::INT AS attempts,
           CASE WHEN faults < 3 THEN regexp_extract(text, {ADDRESS}) END AS reply,
           CASE WHEN faults >= 3 THEN 'TimeoutError: no answer to attempt 3' END AS error
    FROM (SELECT *, length(text) % 5 AS faults FROM documents)"""

CHAT_COMPLETION_CAPPED = f"""
    SELECT request_id,
           CASE WHEN said IS NOT NULL THEN coalesce(array_to_string(said[:256], ' '), '') END
               AS content,
           CASE WHEN said IS NULL THEN 'error' WHEN len(said) > 256 THEN 'length' ELSE 'stop' END
               AS finish_reason,
           coalesce(list_sum(list_transform(messages, lambda m: len({words("m.content")}))), 0)::INT
               AS prompt_tokens,
           len(said[:256])::INT AS completion_tokens
    FROM (SELECT *, {words(question("messages"))} AS said FROM {AGENT_REQUESTS})"""
