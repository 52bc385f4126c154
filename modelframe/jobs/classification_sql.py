"""DuckDB reference queries for the deterministic classification jobs."""

from modelframe.functions.messages import CLASSIFIER_INSTRUCTION
from modelframe.jobs.shared_sql import CLASSES, WHITE_SPACE, tokens

_CLASS_ROWS = "(SELECT unnest(['Music', 'News', 'Politics', 'Sports']) AS label)"

_LABELLED = f"""(
    SELECT prompt_id, question, tagged_category AS label,
           CASE WHEN md5(question) < '3' THEN 'heldout' ELSE 'train' END AS split
    FROM tagged_prompts WHERE question IS NOT NULL AND tagged_category IN {CLASSES})"""

_STOCK_CLASS = f"""CASE list_filter(
        {tokens("question")}, lambda t: t IN ('sports', 'news', 'music', 'politics'))[1]
    WHEN 'sports' THEN 'Sports' WHEN 'music' THEN 'Music' WHEN 'politics' THEN 'Politics'
    ELSE CASE WHEN question IS NOT NULL THEN 'News' END END"""


def _naive_bayes_ctes(training_query: str) -> str:
    """Build the CTEs that compute the naive Bayes ``priors`` and ``weights``."""
    return f"""
    training AS ({training_query}),
    seen AS (SELECT label, unnest({tokens("question")}) AS token FROM training),
    priors AS (
        SELECT label,
               ln((count(prompt_id) + 1) / ((SELECT count(*) FROM training) + 4)) AS log_prior
        FROM {_CLASS_ROWS} LEFT JOIN training USING (label) GROUP BY label),
    weights AS (
        SELECT label, token, occurrences,
               ln((occurrences + 1) / sum(occurrences + 1) OVER (PARTITION BY label)) AS log_weight
        FROM (SELECT label, token, coalesce(n, 0) AS occurrences
              FROM {_CLASS_ROWS} JOIN (SELECT DISTINCT token FROM seen) ON true
              LEFT JOIN (SELECT label, token, count(*) AS n FROM seen GROUP BY ALL)
              USING (label, token)))"""


def _predictions_sql(training_query: str, scoring_query: str) -> str:
    return f"""(
        WITH {_naive_bayes_ctes(training_query)},
        asked AS ({scoring_query}),
        evidence AS (
            SELECT prompt_id, label, sum(log_weight) AS evidence
            FROM (SELECT prompt_id, unnest({tokens("question")}) AS token FROM asked)
            JOIN weights USING (token) GROUP BY ALL),
        gaps AS (
            SELECT prompt_id, label, score - max(score) OVER (PARTITION BY prompt_id) AS gap
            FROM (SELECT prompt_id, label, log_prior + coalesce(evidence, 0) AS score
                  FROM (SELECT prompt_id FROM asked WHERE question IS NOT NULL)
                  JOIN priors ON true LEFT JOIN evidence USING (prompt_id, label)))
        SELECT prompt_id, min(label) FILTER (gap >= -1e-9) AS predicted,
               1 / sum(exp(gap)) AS probability
        FROM (SELECT prompt_id FROM asked) LEFT JOIN gaps USING (prompt_id) GROUP BY prompt_id)"""


CLASS_LIST_PROMPT = f"""
    SELECT coalesce(list(label ORDER BY label), []) AS classes,
           concat('{CLASSIFIER_INSTRUCTION}', string_agg(label || chr(10), '' ORDER BY label),
                  chr(10)) AS prompt
    FROM (SELECT tagged_category AS label FROM tagged_prompts WHERE tagged_category != ''
          GROUP BY tagged_category QUALIFY count(*) * 20 >= sum(count(*)) OVER ())"""

CLASS_LABEL_CHECK = f"""
    SELECT tagged_category,
           CASE WHEN tagged_category IS NULL THEN 'untagged'
                WHEN tagged_category IN {CLASSES} THEN 'exact'
                WHEN regexp_full_match(tagged_category, ' *[A-Za-z]+ *')
                 AND lower(trim(tagged_category)) IN {CLASSES.lower()} THEN 'near'
                ELSE 'unknown' END AS fit,
           count(*) AS row_count, count(*) - count(question) AS null_questions,
           count(*) / sum(count(*)) OVER () AS share
    FROM tagged_prompts GROUP BY tagged_category"""

CHAT_TRAINING_TABLE_JOB = f"""
    SELECT prompt_id, unnest([0, 1, 2]) AS pos, unnest(['system', 'user', 'assistant']) AS role,
           unnest(['{CLASSIFIER_INSTRUCTION}Sports\nNews\nMusic\nPolitics\n\n',
                   coalesce(question, 'None'), tagged_category]) AS content
    FROM tagged_prompts"""

CHAT_TABLE_VALIDATION = f"""
    SELECT conv_id, count(*) AS turns,
           CASE WHEN count(DISTINCT turn) < count(*) THEN 'bad_turn'
                WHEN bool_or(role IS NULL OR role NOT IN ('system', 'user', 'assistant'))
                THEN 'bad_role'
                WHEN bool_or(text IS NULL OR trim(text, {WHITE_SPACE}) = '') THEN 'empty_content'
                WHEN NOT regexp_full_match(string_agg(role[1], '' ORDER BY turn), 's?(ua)*u?')
                THEN 'bad_order'
                WHEN arg_max(role, turn) != 'assistant' THEN 'no_answer'
                ELSE 'valid' END AS verdict
    FROM (SELECT DISTINCT * FROM conversations) GROUP BY conv_id"""

CHAT_SPLIT_EXPORT = f"""
    SELECT prompt_id, split, question, label
    FROM {_LABELLED} WHERE trim(question, {WHITE_SPACE}) != ''"""

CLASSIFIER_TOKEN_WEIGHTS = f"""
    WITH {_naive_bayes_ctes(f"SELECT * FROM {_LABELLED}")}
    SELECT label, token, occurrences, log_weight, log_prior
    FROM weights JOIN priors USING (label)"""

_UNTAGGED_PREDICTIONS = _predictions_sql(
    f"SELECT * FROM {_LABELLED}",
    "SELECT * FROM tagged_prompts WHERE tagged_category IS NULL",
)
SAVED_CLASSIFIER_SCORING = f"SELECT * FROM {_UNTAGGED_PREDICTIONS}"

_HELD_OUT_PREDICTIONS = _predictions_sql(
    f"SELECT * FROM {_LABELLED} WHERE split = 'train'",
    f"SELECT * FROM {_LABELLED} WHERE split = 'heldout'",
)
CLASSIFIER_CONFUSION = f"""
    SELECT label, predicted, row_count,
           row_count / nullif(sum(row_count) OVER (PARTITION BY label), 0) AS label_share,
           row_count / nullif(sum(row_count) OVER (PARTITION BY predicted), 0) AS predicted_share
    FROM (SELECT label, predicted, count(prompt_id) AS row_count
          FROM {_CLASS_ROWS} JOIN (SELECT label AS predicted FROM {_CLASS_ROWS}) ON true
          LEFT JOIN (SELECT * FROM {_HELD_OUT_PREDICTIONS} JOIN {_LABELLED} USING (prompt_id))
          USING (label, predicted) GROUP BY ALL)"""

CLASSIFY_STOCK_MODEL = f"""
    SELECT prompt_id, '"' || predicted || '"' AS response, predicted
    FROM (SELECT prompt_id, {_STOCK_CLASS} AS predicted FROM tagged_prompts)"""

CLASSIFY_STREAM = f"""
    SELECT asked_at::DATE AS day, predicted, count(*) AS prompts,
           count(*) FILTER (predicted = tagged_category) AS agreed
    FROM (SELECT *, {_STOCK_CLASS} AS predicted FROM tagged_prompts WHERE question IS NOT NULL)
    GROUP BY ALL"""
