"""DuckDB reference queries for the evaluation jobs when run with their stub model."""

from modelframe.jobs.agents_sql import AGENT_PACKAGING_JOB
from modelframe.jobs.shared_sql import (
    CASES,
    RANKED_PASSAGES,
    REPLY,
    multiset_intersection_size,
    tokens,
)

_SCORABLE_CASES = f"(SELECT * FROM {CASES} WHERE len(expected) > 0)"

_JUDGED_PASSAGES = f"""(
    SELECT case_id, rank, tool_name, list_has_all(held, expected) AS relevant
    FROM {RANKED_PASSAGES} JOIN {_SCORABLE_CASES} USING (case_id)
    JOIN (SELECT passage_id, {tokens("text")} AS held FROM report_passages) USING (passage_id))"""

_ANSWERS = f"""(
    SELECT *, coalesce(given = expected, false) AS passed,
           2 * {multiset_intersection_size("expected", "given")} / (len(expected) + coalesce(len(given), 0)) AS f1
    FROM (SELECT DISTINCT run_no FROM model_calls WHERE run_no IS NOT NULL)
    JOIN {_SCORABLE_CASES} ON true
    LEFT JOIN (
        SELECT run_no, case_id, {REPLY} AS answer, {tokens("answer")} AS given FROM model_calls
        QUALIFY row_number() OVER (
            PARTITION BY run_no, case_id ORDER BY called_at DESC, call_id DESC) = 1)
    USING (run_no, case_id))"""

AGENT_EVALUATION_JOB = f"""
    SELECT case_id, passage_id, text AS response, common / wanted AS recall,
           2 * common / (wanted + coalesce(len(given), 0)) AS f1
    FROM (SELECT *, {multiset_intersection_size("expected", "given")} AS common,
                 nullif(len(expected), 0) AS wanted
          FROM {CASES}
          LEFT JOIN (SELECT case_id, passage_id, text, {tokens("text")} AS given
                     FROM {RANKED_PASSAGES} JOIN report_passages USING (passage_id) WHERE rank = 1)
          USING (case_id))"""

EVAL_SET_LOAD = f"""
    SELECT case_id, inputs AS request, question, expected_response,
           CASE WHEN question IS NULL THEN 'no_question' WHEN len(expected) > 0 THEN 'ready'
                ELSE 'no_target' END AS status
    FROM {CASES}"""

# DuckDB's edit distance counts bytes, so each pair's characters are first mapped to single bytes.
EVAL_ROW_SCORES = f"""
    SELECT run_no, case_id, answer IS NOT NULL AS answered, passed AS exact_match, f1,
           1 - levenshtein(translate(said, used, bytes), translate(due, used, bytes))
               / greatest(length(said), length(due)) AS edit_similarity
    FROM (SELECT *, array_to_string(list_distinct(string_split(said || due, '')), '') AS used,
                 array_to_string(list_transform(range(1, 128), lambda c: chr(c::INT)), '') AS bytes
          FROM (SELECT *, coalesce(array_to_string(given, ' '), '') AS said,
                       array_to_string(expected, ' ') AS due
                FROM {_ANSWERS}))"""

EVAL_RUN_SUMMARY = f"""
    SELECT run_no, count(case_id) AS cases, count(answer) AS answered,
           avg(passed::INT) AS match_rate, avg(f1) AS mean_f1
    FROM (SELECT DISTINCT run_no FROM model_calls WHERE run_no IS NOT NULL)
    LEFT JOIN {_ANSWERS} USING (run_no) GROUP BY run_no"""

EVAL_RUN_REGRESSIONS = f"""
    SELECT run_no, case_id, lag(run_no) OVER runs AS previous_run,
           CASE WHEN passed THEN 'fixed' ELSE 'broken' END AS change,
           lag(answer) OVER runs AS previous_answer, answer
    FROM {_ANSWERS}
    WINDOW runs AS (PARTITION BY case_id ORDER BY run_no)
    QUALIFY passed != lag(passed) OVER runs"""

EVAL_RETRIEVAL_RECALL = f"""
    SELECT k, count(case_id) AS cases, count(*) FILTER (earliest <= k) AS hits,
           hits / nullif(cases, 0) AS recall,
           sum(CASE WHEN earliest <= k THEN 1 / earliest ELSE 0 END) / nullif(cases, 0) AS mrr
    FROM (SELECT unnest([1, 2, 5, 10]) AS k) LEFT JOIN {_SCORABLE_CASES} ON true
    LEFT JOIN (SELECT case_id, min(rank) AS earliest FROM {_JUDGED_PASSAGES}
               WHERE relevant GROUP BY case_id) USING (case_id)
    GROUP BY k"""

EVAL_CONFIG_COMPARISON = f"""
    SELECT *, rank() OVER (ORDER BY passed DESC)::INT AS rank
    FROM (SELECT agent_id, (SELECT count(*) FROM {_SCORABLE_CASES}) AS cases, count(case_id) AS answered,
                 count(*) FILTER (relevant) AS passed
          FROM agent_configs
          LEFT JOIN (SELECT agent_id, case_id, arg_min(relevant, rank) AS relevant
                     FROM (SELECT agent_id, unnest(tool_names) AS tool_name FROM agent_configs)
                     JOIN {_JUDGED_PASSAGES} USING (tool_name) GROUP BY ALL) USING (agent_id)
          GROUP BY agent_id)"""

PACKAGED_AGENT_EVALUATION_JOB = f"""
    WITH resources AS ({AGENT_PACKAGING_JOB}),
    picked AS (
        SELECT agent_id, case_id, arg_min(passage_id, rank) AS passage_id
        FROM {RANKED_PASSAGES} JOIN resources ON name = tool_name AND kind = 'function'
        GROUP BY ALL)
    SELECT agent_id, case_id, llm_endpoint AS endpoint,
           coalesce(agent_prompt, '') AS system_message, passage_id,
           CASE WHEN len(expected) > 0
                THEN coalesce(list_has_all({tokens("text")}, expected), false) END AS passed
    FROM agent_configs JOIN {CASES} ON question IS NOT NULL
    LEFT JOIN picked USING (agent_id, case_id) LEFT JOIN report_passages USING (passage_id)
    WHERE agent_id NOT IN (SELECT agent_id FROM resources WHERE kind = 'error')"""
