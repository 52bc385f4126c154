"""DuckDB reference queries for the call log jobs."""

from modelframe.jobs.shared_sql import (
    CALLS,
    CLASSES,
    REPLY,
    WHITE_SPACE,
    json_string,
    strict_json,
)

COMPLETION_UNWRAP = f"""
    SELECT call_id, coalesce(len(response.choices), 0)::INT AS choice_count,
           response.choices[1].message.role AS role, {REPLY} AS content,
           response.choices[1].finish_reason AS finish_reason,
           response.usage.prompt_tokens::BIGINT + response.usage.completion_tokens AS total_tokens
    FROM {CALLS}"""

EXTRACTION_RESPONSE_CHECK = f"""
    SELECT call_id,
           CASE WHEN reply IS NULL THEN 'no_reply'
                WHEN body IS NULL THEN 'not_json'
                WHEN json_type(body) != 'OBJECT' THEN 'wrong_root'
                WHEN json_type(body, '$.email') != 'VARCHAR' THEN 'wrong_type'
                ELSE 'valid' END AS verdict,
           {json_string("body", "$.email")} AS email
    FROM (SELECT *, {strict_json("reply")} AS body
          FROM (SELECT call_id, {REPLY} AS reply FROM {CALLS} WHERE format_name = 'extraction'))"""

CLASS_RESPONSE_CHECK = f"""
    WITH replies AS (
        SELECT call_id, trim({REPLY}, {WHITE_SPACE}) AS bare
        FROM {CALLS} WHERE format_name = 'class'),
    decoded AS (
        SELECT *, {json_string("body", "$")} AS quoted
        FROM (SELECT *, {strict_json("bare")} AS body FROM replies))
    SELECT call_id,
           CASE WHEN bare IS NULL THEN 'no_reply' WHEN bare IN {CLASSES} THEN 'bare'
                WHEN quoted IN {CLASSES} THEN 'quoted' ELSE 'invalid' END AS verdict,
           CASE WHEN bare IN {CLASSES} THEN bare WHEN quoted IN {CLASSES} THEN quoted END AS label
    FROM decoded"""

FAILED_CALL_BACKLOG = f"""
    SELECT origin_id, count(*) OVER tries AS attempts, endpoint, called_at AS last_called_at,
           status_code AS last_status,
           status_code IS NULL OR status_code = 429 OR status_code >= 500 AS retryable, request
    FROM {CALLS}
    WHERE origin_id NOT IN (SELECT origin_id FROM model_calls WHERE status_code = 200)
    WINDOW tries AS (PARTITION BY origin_id)
    QUALIFY row_number() OVER (PARTITION BY origin_id ORDER BY called_at DESC, call_id DESC) = 1"""

ENDPOINT_USAGE_STREAM = f"""
    SELECT endpoint, date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
           count(*) FILTER (status_code IS DISTINCT FROM 200) AS failed,
           count(*) FILTER (response.choices[1].finish_reason = 'length') AS capped,
           coalesce(sum(response.usage.prompt_tokens), 0)::BIGINT AS prompt_tokens,
           coalesce(sum(response.usage.completion_tokens), 0)::BIGINT AS completion_tokens
    FROM {CALLS} GROUP BY ALL"""


def _parse_requests_sql(relation: str) -> str:
    return f"""(
        SELECT *, coalesce(json_type(body, '$.messages') = 'ARRAY', false) AS has_list,
               len(list_filter(turns, lambda m: json_type(m, '$.role') = 'VARCHAR'
                   AND json_type(m, '$.content') = 'VARCHAR')) = len(turns) AS well_formed,
               has_list AND well_formed AS parsed,
               CASE WHEN parsed THEN list_transform(
                   turns, lambda m: {{'role': m ->> 'role', 'content': m ->> 'content'}}) END
                   AS messages,
               {json_string("body", "$.custom_inputs.user_email")} AS address
        FROM (SELECT *, json_extract(body, '$.messages[*]') AS turns
              FROM (SELECT *, {strict_json("request")} AS body FROM {relation})))"""


_AGENT_REQUESTS = _parse_requests_sql(
    f"(SELECT call_id, request FROM {CALLS} WHERE agent_id IS NOT NULL)"
)

AGENT_REQUEST_PARSE = f"""
    SELECT call_id, parsed, messages,
           CASE WHEN parsed THEN address END AS user_email,
           CASE WHEN parsed THEN list_sort(list_filter(
               json_keys(body), lambda k: k NOT IN ('messages', 'custom_inputs'))) END
               AS other_fields
    FROM {_AGENT_REQUESTS}"""

REQUEST_SIGNATURE_CHECK = f"""
    SELECT call_id,
           CASE WHEN body IS NULL THEN 'not_json'
                WHEN json_type(body) != 'OBJECT' THEN 'not_object'
                WHEN NOT has_list OR len(turns) = 0 THEN 'no_messages'
                WHEN NOT well_formed THEN 'bad_message'
                WHEN json_type(body, '$.custom_inputs') NOT IN ('OBJECT', 'NULL')
                  OR json_type(body, '$.custom_inputs.user_email') NOT IN ('VARCHAR', 'NULL')
                THEN 'bad_custom_inputs'
                ELSE 'valid' END AS verdict,
           CASE WHEN verdict = 'valid' THEN coalesce(address, '') END AS user_email
    FROM {_AGENT_REQUESTS}"""

SIGNATURE_INFERENCE = f"""
    WITH objects AS (
        SELECT endpoint, body, count(*) OVER (PARTITION BY endpoint) AS total
        FROM (SELECT endpoint, {strict_json("request")} AS body FROM {CALLS})
        WHERE json_type(body) = 'OBJECT'),
    counted AS (
        SELECT endpoint, total, member.key AS field,
               CASE WHEN member.type = 'VARCHAR' THEN 'string'
                    WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(member.type) END AS json_type,
               count(*) AS calls
        FROM objects, json_each(body) AS member GROUP BY ALL)
    SELECT endpoint, field, json_type, calls, calls / total AS share,
           sum(CASE WHEN json_type = 'null' THEN 0 ELSE calls END)
               OVER (PARTITION BY endpoint, field) = total AS required
    FROM counted"""
