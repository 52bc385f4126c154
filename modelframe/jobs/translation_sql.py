"""DuckDB reference queries for the translation jobs, using the lexicon translator."""

from modelframe.jobs.shared_sql import CURRENT_EMAILS, distinct, with_translation, words

_REQUESTS = distinct("translation_requests", "request_id")
_LANGUAGE_PAIRS = "'eng_Latn' AS src_lang, unnest(['ita_Latn', 'fra_Latn']) AS tgt_lang"

TRANSLATION_MODEL_JOB = f"""
    SELECT request_id, any_value(result) FILTER (tgt_lang = 'ita_Latn') AS default_text,
           any_value(result) FILTER (tgt_lang = 'fra_Latn') AS override_text
    FROM {with_translation(f"(SELECT request_id, text, {_LANGUAGE_PAIRS} FROM {_REQUESTS})", "text", "result")}
    GROUP BY request_id"""

TRANSLATE_EMAILS = f"""
    WITH mail AS (SELECT id, title, content, {_LANGUAGE_PAIRS} FROM {CURRENT_EMAILS}),
    titled AS {with_translation("mail", "title", "new_title")}
    SELECT id, tgt_lang, new_title AS title, new_content AS content
    FROM {with_translation("titled", "content", "new_content")}"""

TRANSLATE_ROW_OVERRIDE = f"""
    WITH paired AS (
        SELECT request_id, text, coalesce(params['src_lang'], 'eng_Latn') AS src_lang,
               coalesce(params['tgt_lang'], 'ita_Latn') AS tgt_lang
        FROM {_REQUESTS})
    SELECT request_id, src_lang, tgt_lang,
           CASE WHEN known IS NULL THEN 'unsupported' WHEN text IS NULL THEN 'no_text' ELSE 'ok' END
               AS status,
           CASE WHEN known THEN result END AS translation
    FROM {with_translation("paired", "text", "result")}
    LEFT JOIN (SELECT DISTINCT src_lang, tgt_lang, true AS known FROM lexicon)
    USING (src_lang, tgt_lang)"""

TRANSLATION_SIGNATURE_CHECK = f"""
    SELECT request_id,
           CASE WHEN text IS NULL THEN 'null_text' WHEN stray IS NOT NULL THEN 'unknown_param'
                WHEN malformed IS NOT NULL THEN 'bad_code' ELSE 'valid' END AS verdict,
           CASE WHEN text IS NOT NULL THEN coalesce(stray, malformed) END AS param
    FROM (SELECT *,
                 list_min(list_filter(
                     map_keys(params), lambda k: k NOT IN ('src_lang', 'tgt_lang'))) AS stray,
                 list_min(list_filter(map_keys(params), lambda k: NOT regexp_full_match(
                     params[k], '[a-z]{{3}}_[A-Z][a-z]{{3}}'))) AS malformed
          FROM {_REQUESTS})"""

TRANSLATE_LONG_TEXTS = f"""
    WITH english AS (
        SELECT doc_id, text, 'eng_Latn' AS src_lang, 'ita_Latn' AS tgt_lang
        FROM documents WHERE lang = 'en')
    SELECT doc_id, coalesce(ceil(len({words("text")}) / 200), 0)::INT AS pieces, translation
    FROM {with_translation("english", "text", "translation")}"""

TRANSLATION_STREAM = f"""
    SELECT request_id, sent_at, src_lang, tgt_lang, translation
    FROM ({TRANSLATE_ROW_OVERRIDE}) JOIN {_REQUESTS} USING (request_id) WHERE status = 'ok'"""

TRANSLATION_ROUND_TRIP = rf"""
    WITH english AS (
        SELECT request_id, text, {_LANGUAGE_PAIRS} FROM {_REQUESTS}
        WHERE text IS NOT NULL AND coalesce(params['src_lang'], 'eng_Latn') = 'eng_Latn'),
    abroad AS (
        SELECT request_id, text, outward, tgt_lang AS src_lang, 'eng_Latn' AS tgt_lang
        FROM {with_translation("english", "text", "outward")}),
    trips AS MATERIALIZED (
        SELECT request_id, src_lang AS via_lang, [text, outward, returned] AS texts
        FROM {with_translation("abroad", "outward", "returned")}),
    counts AS (
        SELECT request_id, via_lang, lower(word), count(*) FILTER (leg = 1) AS at_start,
               count(*) FILTER (leg = 2) AS away, count(*) FILTER (leg = 3) AS back
        FROM (SELECT request_id, via_lang, leg, unnest(regexp_extract_all(text, '\p{{L}}+')) AS word
              FROM (SELECT *, unnest(texts) AS text, unnest([1, 2, 3]) AS leg FROM trips))
        GROUP BY ALL)
    SELECT request_id, via_lang, coalesce(sum(at_start), 0)::INT AS words,
           coalesce(sum(least(at_start, away)), 0)::INT AS untranslated,
           coalesce(sum(least(at_start, back)), 0)::INT AS recovered,
           sum(least(at_start, back)) / nullif(sum(at_start), 0) AS recovery
    FROM trips LEFT JOIN counts USING (request_id, via_lang) GROUP BY ALL"""
