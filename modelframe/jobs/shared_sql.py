"""Shared SQL fragments for the DuckDB queries in the other ``*_sql`` modules."""

CLASSES = "('Sports', 'News', 'Music', 'Politics')"
ADDRESS = r"'[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'"
WHITE_SPACE = "' ' || chr(9) || chr(13) || chr(10)"
REPLY = "response.choices[1].message.content"

CURRENT_EMAILS = """(
    SELECT * FROM emails
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1 AND NOT deleted)"""


def distinct(table: str, key: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}) = 1)"


CALLS = distinct("model_calls", "call_id")
AGENT_REQUESTS = distinct("agent_requests", "request_id")


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def words(text: str) -> str:
    return rf"regexp_extract_all({text}, '[^ \t\r\n]+')"


def question(messages: str) -> str:
    return f"list_filter({messages}, lambda m: m.role = 'user')[-1].content"


def multiset_intersection_size(left: str, right: str) -> str:
    return f"""coalesce(list_sum(list_transform(list_distinct({left}), lambda t: least(
        len(list_filter({left}, lambda x: x = t)),
        coalesce(len(list_filter({right}, lambda x: x = t)), 0)))), 0)"""


def token_counts(table: str, key: str, text: str, width: int = 1024) -> str:
    """Build SQL for the non-zero elements of the hashing embedder's vectors: key, position, n."""
    return f"""(
        SELECT {key}, ('0x' || substr(md5(token), 1, 8))::BIGINT % {width} AS position,
               count(*) AS n
        FROM (SELECT {key}, unnest({tokens(text)}) AS token FROM {table})
        GROUP BY ALL)"""


def is_valid_vector(vector: str) -> str:
    return f"""coalesce(len({vector}) = 1024
        AND len(list_filter({vector}, lambda x: isfinite(x))) = 1024, false)"""


INDEX_ENTRIES = f"""(
    SELECT * REPLACE (text_vector::DOUBLE[] AS text_vector) FROM index_records
    WHERE id IS NOT NULL AND {is_valid_vector("text_vector")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_seq DESC) = 1)"""


def strict_json(text: str) -> str:
    """Build SQL that parses ``text`` as strict JSON, yielding null if it is invalid.

    DuckDB's own parser accepts trailing commas, NaN and duplicate keys.
    """
    valid_json = f"CASE WHEN json_valid({text}) THEN {text} END"
    masked_text = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"""(CASE WHEN NOT regexp_matches({masked_text}, '(?i),\s*[\]}}]|nan|inf')
        AND (SELECT count(*) = count(DISTINCT fullkey) FROM json_tree({valid_json}))
        THEN {valid_json} END)::JSON"""


def json_string(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN {value} ->> '{path}' END"


def with_translation(table: str, text: str, output_column: str) -> str:
    """Build SQL that adds a column's lexicon translation. ``table`` needs src_lang and tgt_lang."""
    return rf"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {table}),
        best AS (
            SELECT * FROM lexicon QUALIFY row_number() OVER (
                PARTITION BY src_lang, tgt_lang, src_token ORDER BY weight DESC, tgt_token) = 1),
        runs AS (
            SELECT row_no, src_lang, tgt_lang, unnest(parts) AS run,
                   generate_subscripts(parts, 1) AS place
            FROM (SELECT *, regexp_extract_all({text}, '\p{{L}}+|\P{{L}}+') AS parts
                  FROM numbered)),
        joined AS (
            SELECT row_no, string_agg(coalesce(tgt_token, run), '' ORDER BY place) AS joined
            FROM runs r LEFT JOIN best b ON r.src_lang = b.src_lang AND r.tgt_lang = b.tgt_lang
                AND src_token = CASE WHEN regexp_matches(run, '\p{{L}}') THEN lower(run) END
            GROUP BY row_no)
        SELECT numbered.* EXCLUDE (row_no), coalesce(joined, {text}) AS {output_column}
        FROM numbered LEFT JOIN joined USING (row_no))"""


def shared_token_counts(queries: str, keys: str) -> str:
    """Build SQL that counts the distinct tokens each question shares with each passage.

    ``queries`` needs a question column. The output has ``keys``, passage_id, tool_name and shared.
    """
    return f"""(
        SELECT {keys}, passage_id, tool_name, count(*) AS shared
        FROM (SELECT {keys}, unnest(list_distinct({tokens("question")})) AS token FROM {queries})
        JOIN (SELECT passage_id, tool_name, unnest(list_distinct({tokens("text")})) AS token
              FROM report_passages) USING (token)
        GROUP BY ALL)"""


CASES = f"""(
    SELECT *, {question("inputs.messages")} AS question, {tokens("expected_response")} AS expected
    FROM eval_cases)"""

RANKED_PASSAGES = f"""(
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY shared DESC, passage_id) AS rank
    FROM {shared_token_counts(CASES, "case_id")})"""
