"""DuckDB reference queries for the agent jobs when run with their stub model."""

from modelframe.jobs.shared_sql import (
    AGENT_REQUESTS,
    CALLS,
    CURRENT_EMAILS,
    RANKED_PASSAGES,
    json_string,
    question,
    shared_token_counts,
    strict_json,
    tokens,
)

_SPANS = f"""(
    SELECT call_id, agent_id, unnest(response.trace) AS span,
           (generate_subscripts(response.trace, 1) - 1)::INT AS pos
    FROM {CALLS})"""


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _answers_sql(extra_hits_sql: str = "") -> str:
    return f"""(
        WITH asked AS (
            SELECT request_id, tool_names, {question("messages")} AS question,
                   CASE WHEN llm_endpoint IS NULL THEN 'unknown_agent'
                        WHEN question IS NULL THEN 'no_question' ELSE 'ok' END AS status,
                   CASE WHEN contains(lower(question), 'my email')
                        THEN nullif(custom_inputs['user_email'], '') END AS address
            FROM {AGENT_REQUESTS} LEFT JOIN agent_configs USING (agent_id)),
        hits AS (
            SELECT request_id, tool_name AS source_tool, passage_id AS source_id, shared, text
            FROM {shared_token_counts("asked", "request_id")} JOIN asked USING (request_id)
            JOIN report_passages USING (passage_id, tool_name)
            WHERE list_contains(tool_names, tool_name)
            {extra_hits_sql}),
        best AS (
            SELECT hits.* FROM hits JOIN asked USING (request_id)
            WHERE status = 'ok' AND address IS NULL
            QUALIFY row_number() OVER (
                PARTITION BY request_id ORDER BY shared DESC, source_id, source_tool) = 1)
        SELECT request_id, status,
               CASE WHEN status = 'ok' THEN coalesce(address, text, 'I do not know.') END AS answer,
               source_tool, source_id
        FROM asked LEFT JOIN best USING (request_id))"""


AGENT_BATCH_JOB = (
    f"SELECT request_id, status, answer, source_id AS passage_id FROM {_answers_sql()}"
)

AGENT_REQUEST_STREAM = f"""
    SELECT request_id, answer, passage_id FROM ({AGENT_BATCH_JOB}) WHERE status = 'ok'"""

AGENT_PACKAGING_JOB = """
    WITH entries AS (
        SELECT *, string_split(entry, '.') AS parts, ends_with(entry, '*') AS starred
        FROM (SELECT agent_id, generate_subscripts(tool_names, 1)::INT AS pos,
                     unnest(tool_names) AS entry
              FROM agent_configs))
    SELECT agent_id, 0 AS pos, 'endpoint' AS kind, llm_endpoint AS name FROM agent_configs
    UNION ALL
    SELECT agent_id, pos, 'function', full_name
    FROM entries JOIN tool_catalog ON catalog_name = parts[1] AND schema_name = parts[2]
    WHERE starred AND len(parts) = 3
    UNION ALL
    SELECT agent_id, pos, 'error', entry FROM entries
    WHERE entry IS NULL OR starred AND len(parts) != 3
    UNION ALL
    SELECT agent_id, pos, 'function', entry FROM entries WHERE NOT starred"""

AGENT_USER_CONTEXT = f"""
    SELECT request_id, pos, message.role AS role, message.content AS content
    FROM (SELECT request_id, (generate_subscripts(listed, 1) - 1)::INT AS pos,
                 unnest(listed) AS message
          FROM (SELECT request_id,
                       CASE WHEN coalesce(cardinality(custom_inputs), 0) = 0
                            THEN coalesce(agent_prompt, '')
                            WHEN map_contains(custom_inputs, 'user_email')
                            THEN concat(agent_prompt, chr(10), 'The user email is ',
                                        coalesce(custom_inputs['user_email'], 'None')) END AS told,
                       CASE WHEN told IS NULL THEN messages
                            ELSE list_prepend({{'role': 'system', 'content': told}}, messages)
                            END AS listed
                FROM {AGENT_REQUESTS} JOIN agent_configs USING (agent_id)
                WHERE messages IS NOT NULL))"""

AGENT_TOOL_ATTACH = f"""
    SELECT request_id, llm_endpoint AS endpoint,
           CASE WHEN tool_names IS NULL THEN [] WHEN len(tool_names) = 0 THEN tools
                ELSE list_transform(tool_names, lambda n: {{'type': 'uc_function', 'name': n}})
                END AS tools,
           coalesce(len(tool_names) > 0, false) AS return_trace
    FROM {AGENT_REQUESTS} JOIN agent_configs USING (agent_id)"""

REQUESTS_FROM_TURNS = """
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text) AS place
        FROM (SELECT DISTINCT * FROM conversations)
        WHERE turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL)
    SELECT conv_id,
           list({'role': role, 'content': text} ORDER BY place) FILTER (place <= asked) AS messages,
           any_value(text) FILTER (place = asked + 1 AND role = 'assistant') AS logged_answer
    FROM placed
    JOIN (SELECT conv_id, max(place) AS asked FROM placed WHERE role = 'user' GROUP BY conv_id)
    USING (conv_id) GROUP BY conv_id"""

TOOL_CALL_EXECUTION = f"""
    WITH listed AS (
        SELECT call_id, (generate_subscripts(wanted, 1) - 1)::INT AS pos, unnest(wanted) AS item
        FROM (SELECT call_id, response.choices[1].message.tool_calls AS wanted FROM {CALLS})),
    asked AS MATERIALIZED (
        SELECT call_id, pos, name, {json_string("body", "$.query")} AS question,
               CASE WHEN NOT coalesce(name IN (SELECT full_name FROM tool_catalog), false)
                    THEN 'unknown_tool'
                    WHEN name NOT IN (SELECT tool_name FROM report_passages) THEN 'not_search'
                    WHEN question IS NULL THEN 'bad_arguments' END AS refusal
        FROM (SELECT *, {strict_json("arguments")} AS body
              FROM (SELECT call_id, pos, item.name, item.arguments FROM listed))),
    found AS (
        SELECT call_id, pos, passage_id
        FROM {shared_token_counts("asked", "call_id, pos")} JOIN asked USING (call_id, pos)
        WHERE refusal IS NULL AND name = tool_name
        QUALIFY row_number() OVER (PARTITION BY call_id, pos ORDER BY shared DESC, passage_id) = 1)
    SELECT call_id, pos,
           coalesce(refusal, CASE WHEN passage_id IS NULL THEN 'no_match' ELSE 'ok' END) AS status,
           passage_id, text AS result
    FROM asked LEFT JOIN found USING (call_id, pos) LEFT JOIN report_passages USING (passage_id)"""

AGENT_TOOL_ROUNDS = f"""
    WITH RECURSIVE walks AS (
        SELECT case_id, [passage_id] AS path, refers_to
        FROM {RANKED_PASSAGES} JOIN report_passages USING (passage_id) WHERE rank = 1
        UNION ALL
        SELECT case_id, list_append(path, passage_id), linked.refers_to
        FROM walks JOIN report_passages linked ON passage_id = walks.refers_to
        WHERE len(path) < 5 AND NOT list_contains(path, passage_id))
    SELECT case_id,
           CASE WHEN path IS NULL THEN 'no_match' WHEN refers_to IS NULL THEN 'answered'
                WHEN refers_to NOT IN (SELECT passage_id FROM report_passages) THEN 'broken'
                WHEN list_contains(path, refers_to) THEN 'loop' ELSE 'limit' END AS outcome,
           coalesce(len(path), 0)::INT AS rounds, path[-1] AS passage_id
    FROM eval_cases LEFT JOIN walks USING (case_id)
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY len(path) DESC) = 1"""

AGENT_MAILBOX_SEARCH = f"""
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, id)::INT AS rank,
           id, count(*)::INT AS shared
    FROM (SELECT request_id, {_ascii_lower("nullif(custom_inputs['user_email'], '')")} AS mailbox,
                 unnest(list_distinct({tokens(question("messages"))})) AS token
          FROM {AGENT_REQUESTS})
    JOIN (SELECT id, {_ascii_lower("to_email")} AS mailbox,
                 unnest(list_distinct({tokens("content")})) AS token
          FROM {CURRENT_EMAILS}) USING (mailbox, token)
    GROUP BY request_id, id QUALIFY rank <= 2"""

_MAIL_HITS = f"""
    UNION ALL
    SELECT request_id, 'mail.own.search', id, shared, content
    FROM ({AGENT_MAILBOX_SEARCH}) JOIN {CURRENT_EMAILS} USING (id)"""
AGENT_MAIL_ANSWERS = f"SELECT * FROM {_answers_sql(_MAIL_HITS)}"

AGENT_TRACE_SPLIT = f"""
    WITH RECURSIVE spans AS (SELECT call_id, pos, span.* FROM {_SPANS}),
    rooted AS (
        SELECT call_id, pos, 0 AS depth FROM spans WHERE parent_pos IS NULL
        UNION ALL
        SELECT spans.call_id, spans.pos, depth + 1
        FROM spans JOIN rooted ON spans.call_id = rooted.call_id AND parent_pos = rooted.pos)
    SELECT call_id, pos, parent_pos, depth, kind, name, duration_ms, error
    FROM spans LEFT JOIN rooted USING (call_id, pos)"""

TRACE_TIME_BREAKDOWN = f"""
    WITH spans AS (
        SELECT call_id, agent_id, pos, span.parent_pos, coalesce(span.kind, 'unknown') AS kind,
               span.error, coalesce(span.duration_ms, 0) AS duration
        FROM {_SPANS} WHERE agent_id IS NOT NULL AND span IS NOT NULL),
    children AS (
        SELECT call_id, parent_pos AS place, sum(duration) AS delegated
        FROM spans WHERE parent_pos != pos GROUP BY ALL)
    SELECT agent_id, kind, count(*) AS spans, count(error) AS errors,
           sum(duration)::BIGINT AS total_ms,
           sum(greatest(duration - coalesce(delegated, 0), 0))::BIGINT AS own_ms
    FROM spans LEFT JOIN children ON spans.call_id = children.call_id AND pos = place
    GROUP BY agent_id, kind"""

TOOL_USE_AUDIT = f"""
    SELECT agent_id, tool_name, listed IS NOT NULL AS declared, coalesce(used, 0) AS uses
    FROM (SELECT DISTINCT agent_id, name AS tool_name, true AS listed
          FROM ({AGENT_PACKAGING_JOB}) WHERE kind = 'function')
    FULL JOIN (SELECT agent_id, span.name AS tool_name, count(*) AS used FROM {_SPANS}
               WHERE agent_id IS NOT NULL AND span.kind = 'tool' AND span.name IS NOT NULL
               GROUP BY ALL) USING (agent_id, tool_name)"""

AGENT_FUNCTION_TOOLS = f"""
    WITH mail AS {CURRENT_EMAILS},
    inboxes AS (
        SELECT request_id, CASE WHEN address IS NOT NULL THEN count(id) END AS mails,
               last(id ORDER BY changed_at, id) AS latest_id
        FROM (SELECT *, nullif(custom_inputs['user_email'], '') AS address FROM {AGENT_REQUESTS}
              WHERE {question("messages")} IS NOT NULL)
        LEFT JOIN mail
            ON {_ascii_lower("to_email")} = {_ascii_lower("address")} AND changed_at <= sent_at
        GROUP BY request_id, address)
    SELECT request_id, (mails IS NOT NULL)::INT + (latest_id IS NOT NULL)::INT AS tool_calls,
           mails, latest_id, title
    FROM inboxes LEFT JOIN mail ON id = latest_id"""
