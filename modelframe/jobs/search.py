"""Jobs for exact and approximate (cell-based) vector search."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.jobs.indexing import (
    DIMENSION,
    RECORD_INDEX,
    open_indexes,
    open_email_index,
)
from modelframe.models.embedding import Embedder
from modelframe.models.latent import FEATURE_COUNT, fit_latent_embedder
from modelframe.models.registry import Registry
from modelframe.models.signature import Signature
from modelframe.models.standins import hashing_embedder
from modelframe.models.translation import LexiconTranslator, Translator
from modelframe.operators.cells import CellSettings
from modelframe.operators.emails import current_emails
from modelframe.operators.index_sync import sync_changes
from modelframe.operators.neighbors import neighbor_graph, recall_by_budget
from modelframe.operators.vector_search import VectorTable, nearest, nearest_to
from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import resolve_work_dir
from modelframe.sources.tables import (
    before,
    create_local_dataframe,
    read_table_stream,
    read_table,
)
from modelframe.streaming.indexing import build_search_stream

DEFAULT_RESULTS = 2
EMBEDDER_SIGNATURE = Signature({"text": "string"}, {"vector": "array<float>"})


def email_index_search_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Embedder | None = None,
    count: int = DEFAULT_RESULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Embed the current emails into a stored index and find each query's nearest neighbors."""
    model = model or hashing_embedder(DIMENSION)
    indexes = open_indexes(spark, work_dir)
    emails = read_table(spark, data_dir, "emails")
    sync_changes(open_email_index(indexes, model), emails, "content", model)
    texts = read_table(spark, data_dir, "search_queries").select(
        "query_id", "query_text"
    )
    queries = VectorTable.embedding(texts, "query_id", "query_text", model)
    results = indexes.open("emails").search(queries, count, "cosine", ["content"])
    return results.select("query_id", "rank", "id", "content", "score")


def latent_embedder_training(
    spark: SparkSession,
    data_dir: str,
    *,
    dimension: int = 64,
    feature_count: int = FEATURE_COUNT,
    name: str = "email_embedder",
    work_dir: str | None = None,
) -> DataFrame:
    """Train a small embedding model on the emails and register it for semantic search."""
    emails = current_emails(read_table(spark, data_dir, "emails"))
    model = fit_latent_embedder(emails, "content", dimension, feature_count)
    registry = Registry(spark, f"{resolve_work_dir(spark, work_dir)}/models")
    version = registry.save(name, model, EMBEDDER_SIGNATURE)
    learned_vector_count = int(model.backend.settings["projection"].any(axis=1).sum())
    report = [
        {"name": name, "version": version, "vectors_learnt": learned_vector_count}
    ]
    return create_local_dataframe(
        spark, report, "name string, version int, vectors_learnt int"
    )


def pretrained_semantic_search(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Embedder | None = None,
    count: int = DEFAULT_RESULTS,
    name: str = "email_embedder",
    work_dir: str | None = None,
) -> DataFrame:
    """Run a semantic search over the emails for each query, using a registered embedding model.

    Pass the pretrained model as an ``Embedder``, or register it under ``work_dir`` beforehand;
    this job does no training. Each model version has its own index, because embeddings from
    different models are not comparable.
    """
    base_dir = resolve_work_dir(spark, work_dir)
    registry = Registry(spark, f"{base_dir}/models")
    existing_model = registry.load(name).model if name in registry else None
    if model and (
        existing_model is None
        or model.backend.describe() != existing_model.backend.describe()
    ):
        registry.save(name, model, EMBEDDER_SIGNATURE)
    saved = registry.load(name)
    return email_index_search_job(
        spark,
        data_dir,
        model=saved.model,
        count=count,
        work_dir=f"{base_dir}/{name}_{saved.version}",
    )


def document_text_search(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Embedder | None = None,
    count: int = DEFAULT_RESULTS,
) -> DataFrame:
    """Find the documents closest to each benchmark passage, embedding both on the fly."""
    model = model or hashing_embedder(DIMENSION)
    documents = repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    passages = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    entries = VectorTable.embedding(documents, "doc_id", "text", model)
    queries = VectorTable.embedding(passages, "item_id", "text", model)
    return nearest(entries, queries, count, "cosine").select(
        "item_id", "rank", "doc_id", "score"
    )


def cross_language_search(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Embedder | None = None,
    translator: Translator | None = None,
    count: int = DEFAULT_RESULTS,
) -> DataFrame:
    """Search English emails with queries in other languages, translating each query first."""
    model = model or hashing_embedder(DIMENSION)
    translator = translator or LexiconTranslator(read_table(spark, data_dir, "lexicon"))
    queries = read_table(spark, data_dir, "search_queries").withColumns(
        {
            "src_lang": F.coalesce("query_lang", F.lit("eng_Latn")),
            "tgt_lang": F.lit("eng_Latn"),
        }
    )
    supported_queries = translator.with_support(queries).filter("supported")
    translated = translator.translate(supported_queries, F.col("query_text"), "english")
    texts = translated.select("query_id", "english", F.col("english").alias("query"))
    emails = current_emails(read_table(spark, data_dir, "emails")).select(
        "id", "content"
    )
    results = nearest(
        VectorTable.embedding(emails, "id", "content", model),
        VectorTable.embedding(texts, "query_id", "query", model),
        count,
        "cosine",
    )
    return results.select("query_id", "rank", "english", "id", "score")


def vector_search_single(
    spark: SparkSession,
    data_dir: str,
    *,
    vector: Sequence[float] | None = None,
    count: int = DEFAULT_RESULTS,
    columns: Sequence[str] = ("id", "content"),
) -> DataFrame:
    """Find the nearest neighbors of one vector, defaulting to the first valid saved query vector."""
    if vector is None:
        valid_queries = _searches(spark, data_dir).sound().rows
        vector = valid_queries.agg(F.min_by("query_vector", "query_id")).collect()[0][0]
    return nearest_to(_load_index_entries(spark, data_dir), vector, count, columns)


def vector_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requested number of exact nearest neighbors for each saved query."""
    entries = _load_index_entries(spark, data_dir).keeping("content")
    results = nearest(
        entries, _searches(spark, data_dir, "num_results"), _requested_result_count()
    )
    return results.select("query_id", "rank", "id", "content", "distance")


def vector_search_metrics(
    spark: SparkSession, data_dir: str, *, count: int = DEFAULT_RESULTS
) -> DataFrame:
    """Rank by cosine similarity and by dot product, which differ for unnormalized vectors."""
    entries = _load_index_entries(spark, data_dir).keeping()
    queries = _searches(spark, data_dir)
    cosine_results, dot_results = (
        nearest(entries, queries, count, metric).withColumn("metric", F.lit(metric))
        for metric in ("cosine", "dot")
    )
    return cosine_results.unionByName(dot_results).select(
        "query_id", "metric", "rank", "id", "score"
    )


def vector_search_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's nearest neighbors among the emails that match its sender filter."""
    entries = _load_index_entries(spark, data_dir).keeping("from_email", "title")
    queries = _searches(spark, data_dir, "from_email", "num_results")
    results = nearest(entries, queries, _requested_result_count(), same="from_email")
    return results.select("query_id", "rank", "id", "title", "distance")


def vector_search_indexed(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    cells: CellSettings | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run approximate search for the saved queries, probing only a stored index's nearest cells."""
    index = open_indexes(spark, work_dir).open_or_create("records", RECORD_INDEX)
    index.upsert(read_table(spark, data_dir, "index_records"), cells or CellSettings())
    results = index.reopened().search_cells(_searches(spark, data_dir), count)
    return results.select("query_id", "rank", "id", "distance")


def indexed_search_after_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    cells: CellSettings | None = None,
    built_at: str = "2024-03-15",
    work_dir: str | None = None,
) -> DataFrame:
    """Build cells from the records sent before ``built_at``, upsert the rest, then search."""
    records = read_table(spark, data_dir, "index_records")
    before_cutoff = before("sent_at", built_at)
    index = open_indexes(spark, work_dir).open_or_create("records", RECORD_INDEX)
    index.upsert(records.filter(before_cutoff), cells or CellSettings())
    index.reopened().upsert(records.filter(~before_cutoff))
    results = index.reopened().search_cells(
        _searches(spark, data_dir), count, ["record_seq"]
    )
    return results.select("query_id", "rank", "id", "record_seq", "distance")


def search_recall_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    budgets: Sequence[int] = (2, 10, 30, 100),
    cells: CellSettings | None = None,
) -> DataFrame:
    """Measure approximate search recall at several scan budgets, each a percentage of the index."""
    entries = _load_index_entries(spark, data_dir)
    queries = _searches(spark, data_dir)
    return recall_by_budget(entries, queries, count, budgets, cells)


def similar_email_graph(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = DEFAULT_RESULTS,
    cells: CellSettings | None = None,
) -> DataFrame:
    """Build an approximate k-nearest-neighbor graph of the indexed emails."""
    return neighbor_graph(_load_index_entries(spark, data_dir), count, cells)


def saved_search_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = DEFAULT_RESULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain the exact top-k results of each saved query as records stream into the index."""
    base_dir = resolve_work_dir(spark, work_dir)
    index = open_indexes(spark, base_dir).open_or_create("records", RECORD_INDEX)
    records = read_table_stream(spark, data_dir, "index_records")
    queries = _searches(spark, data_dir)
    store = build_search_stream(
        records, index, queries, count, f"{base_dir}/saved_searches"
    ).drain()
    return store.read("results").select(
        "query_id", "rank", "id", "record_seq", "distance"
    )


def _load_index_entries(spark: SparkSession, data_dir: str) -> VectorTable:
    return RECORD_INDEX.resolve(read_table(spark, data_dir, "index_records"))


def _searches(spark: SparkSession, data_dir: str, *settings: str) -> VectorTable:
    queries = read_table(spark, data_dir, "search_queries")
    return VectorTable(queries, "query_id", "query_vector", DIMENSION).keeping(
        *settings
    )


def _requested_result_count() -> Column:
    return F.coalesce("num_results", F.lit(DEFAULT_RESULTS))
