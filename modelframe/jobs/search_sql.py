"""Brute-force DuckDB reference queries for the exact search jobs."""

from modelframe.jobs.shared_sql import (
    CURRENT_EMAILS,
    INDEX_ENTRIES,
    is_valid_vector,
    token_counts,
    with_translation,
)


def _rank_by_text_similarity(
    queries: str,
    query_key: str,
    query_text: str,
    docs: str,
    doc_key: str,
    doc_text: str,
):
    return f"""(
        WITH asked AS MATERIALIZED {token_counts(queries, query_key, query_text)},
        held AS MATERIALIZED {token_counts(docs, doc_key, doc_text)},
        products AS (
            SELECT {query_key}, {doc_key}, sum(asked.n * held.n) AS product
            FROM asked JOIN held USING (position) GROUP BY ALL),
        scored AS (
            SELECT {query_key}, {doc_key}, round(coalesce(product, 0) / (a.norm * h.norm), 9) AS score
            FROM (SELECT {query_key}, sqrt(sum(n * n)) AS norm FROM asked GROUP BY ALL) a
            JOIN (SELECT {doc_key}, sqrt(sum(n * n)) AS norm FROM held GROUP BY ALL) h ON true
            LEFT JOIN products USING ({query_key}, {doc_key}))
        SELECT *, row_number() OVER (
            PARTITION BY {query_key} ORDER BY score DESC, {doc_key})::INT AS rank
        FROM scored QUALIFY rank <= 2)"""


_SEARCHES = f"""(
    SELECT query_id, query_vector::DOUBLE[] AS query_vector, from_email AS sender,
           coalesce(num_results, 2) AS wanted
    FROM search_queries WHERE {is_valid_vector("query_vector")})"""


def _rank_by_distance(join_condition: str = "true") -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id)::INT AS rank
        FROM (SELECT * EXCLUDE (query_vector, text_vector),
                     list_distance(query_vector, text_vector) AS distance
              FROM {_SEARCHES} JOIN {INDEX_ENTRIES} ON {join_condition}))"""


EMAIL_INDEX_SEARCH_JOB = f"""
    WITH mail AS {CURRENT_EMAILS}
    SELECT query_id, rank, id, content, score
    FROM {_rank_by_text_similarity("search_queries", "query_id", "query_text", "mail", "id", "content")}
    JOIN mail USING (id)"""

DOCUMENT_TEXT_SEARCH = f"""
    SELECT item_id, rank, doc_id, score
    FROM {_rank_by_text_similarity("benchmark", "item_id", "text", "documents", "doc_id", "text")}"""

CROSS_LANGUAGE_SEARCH = f"""
    WITH abroad AS (
        SELECT query_id, query_text, query_lang AS src_lang, 'eng_Latn' AS tgt_lang
        FROM search_queries
        WHERE query_lang IN (SELECT src_lang FROM lexicon WHERE tgt_lang = 'eng_Latn')),
    searches AS MATERIALIZED {with_translation("abroad", "query_text", "english")}
    SELECT query_id, rank, english, id, score
    FROM {_rank_by_text_similarity("searches", "query_id", "english", CURRENT_EMAILS, "id", "content")}
    JOIN searches USING (query_id)"""

VECTOR_SEARCH_SINGLE = f"""
    SELECT rank, id, content, distance FROM {_rank_by_distance()}
    WHERE rank <= 2 AND query_id = (SELECT min(query_id) FROM {_SEARCHES})"""

VECTOR_SEARCH_BATCH = f"""
    SELECT query_id, rank, id, content, distance FROM {_rank_by_distance()} WHERE rank <= wanted"""

VECTOR_SEARCH_METRICS = f"""
    WITH pairs AS (
        SELECT query_id, id, list_dot_product(query_vector, text_vector) AS product,
               sqrt(list_dot_product(query_vector, query_vector))
                   * sqrt(list_dot_product(text_vector, text_vector)) AS norms
        FROM {_SEARCHES} JOIN {INDEX_ENTRIES} ON true),
    scored AS (
        SELECT query_id, 'dot' AS metric, id, round(product, 9) AS score FROM pairs
        UNION ALL
        SELECT query_id, 'cosine', id, round(product / norms, 9) FROM pairs WHERE norms > 0)
    SELECT query_id, metric,
           row_number() OVER (PARTITION BY query_id, metric ORDER BY score DESC, id)::INT AS rank,
           id, score
    FROM scored QUALIFY rank <= 2"""

VECTOR_SEARCH_FILTERED = f"""
    SELECT query_id, rank, id, title, distance
    FROM {_rank_by_distance("sender = from_email")} WHERE rank <= wanted"""

SAVED_SEARCH_STREAM = f"""
    SELECT query_id, rank, id, record_seq, distance FROM {_rank_by_distance()} WHERE rank <= 2"""
