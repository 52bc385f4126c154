"""Jobs that embed emails and build, load, sync and audit their vector index."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.functions.vectors import norm
from modelframe.models.embedding import Embedder
from modelframe.models.standins import hashing_embedder
from modelframe.operators.cells import CELL, CellSettings
from modelframe.operators.emails import current_emails, sample_emails
from modelframe.operators.index_migration import Migration
from modelframe.operators.index_sync import (
    audit_index,
    compare_versions,
    sync_changes,
    upsert_report,
)
from modelframe.operators.vector_index import Indexes, IndexSpec, VectorIndex
from modelframe.plans.workspace import materialize, resolve_work_dir
from modelframe.sources.store import save_tables
from modelframe.sources.tables import (
    EMAIL_FIELDS,
    SCHEMAS,
    before,
    create_local_dataframe,
    read_table_stream,
    read_table,
)
from modelframe.streaming.indexing import build_sync_stream, build_upsert_stream

DIMENSION = 1024
PAYLOAD = ("from_email", "to_email", "title", "content")

# EMAIL_INDEX is derived from the emails table; clients write directly to RECORD_INDEX.
EMAIL_INDEX = IndexSpec(
    f"id bigint, version int, {EMAIL_FIELDS}, text_vector array<float>",
    primary_key="id",
    vector_column="text_vector",
    dimension=DIMENSION,
    sequence_column="version",
)
RECORD_INDEX = IndexSpec(
    SCHEMAS["index_records"],
    primary_key="id",
    vector_column="text_vector",
    dimension=DIMENSION,
    sequence_column="record_seq",
)


def generated_sample_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one templated email per row of the emails table, to test an index at that scale."""
    return sample_emails(spark, read_table(spark, data_dir, "emails").count())


def email_embedding(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Embedder | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Save the current emails with their embeddings and return the non-zero vector elements."""
    model = model or hashing_embedder(DIMENSION, unit_length=True)
    emails = current_emails(read_table(spark, data_dir, "emails"))
    path = f"{resolve_work_dir(spark, work_dir)}/embedded_emails"
    store = save_tables(
        spark, path, emails=emails.withColumn("text_vector", model("content"))
    )
    return (
        store.read("emails")
        .select("id", F.posexplode("text_vector").alias("position", "value"))
        .filter(F.col("value") != 0)
        .withColumn("value", F.col("value").cast("double"))
    )


def index_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "trial",
    work_dir: str | None = None,
) -> DataFrame:
    """Create, load, reopen, drop and recreate an index, reporting its stored state at each stage.

    An empty index left by a previous run is replaced. An existing non-empty index is rejected.
    """
    indexes = open_indexes(spark, work_dir)
    stages = []

    def record_stage(index: VectorIndex | None) -> None:
        stage = {"stage": len(stages) + 1, "present": indexes.exists(name)}
        if index is not None:
            stage["primary_key"], stage["dimension"] = (
                index.spec.primary_key,
                index.spec.dimension,
            )
            stage["row_count"] = index.entries().rows.count()
        stages.append(stage)

    if (
        indexes.exists(name)
        and not indexes.open_or_create(name, RECORD_INDEX).table.segment_count
    ):
        indexes.drop(name)
    index = indexes.create(name, RECORD_INDEX)
    record_stage(index.reopened())
    index.upsert(read_table(spark, data_dir, "index_records"))
    record_stage(index.reopened())
    record_stage(indexes.open(name))
    indexes.drop(name)
    record_stage(None)
    record_stage(indexes.create(name, RECORD_INDEX).reopened())
    schema = "stage int, present boolean, primary_key string, dimension int, row_count bigint"
    return create_local_dataframe(spark, stages, schema)


def index_record_check(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Validate records against the index's key and vector constraints and quarantine invalid ones.

    ``fits_int`` is false for keys that would overflow an index with a 32-bit key.
    """
    validated = RECORD_INDEX.screen(read_table(spark, data_dir, "index_records"))
    rejected_record = F.when(F.col("verdict") != "valid", F.struct("*")).alias(
        "refused"
    )
    results = materialize(
        validated.select("record_seq", "id", "verdict", rejected_record).dropDuplicates(
            ["record_seq"]
        )
    )
    quarantine = results.filter(F.isnotnull("refused")).select("refused.*")
    save_tables(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/record_check",
        quarantine=quarantine,
    )
    return results.drop("refused").withColumn(
        "fits_int", F.col("id").between(-(2**31), 2**31 - 1)
    )


def index_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_until: str = "2024-03-15",
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert client records into a stored index in two batches and return its entries."""
    records = read_table(spark, data_dir, "index_records")
    before_cutoff = before("sent_at", first_load_until)
    index = open_indexes(spark, work_dir).open_or_create("records", RECORD_INDEX)
    index.upsert(records.filter(before_cutoff))
    index.upsert(records.filter(~before_cutoff))
    return _list_index_entries(index, "record_seq", *PAYLOAD)


def index_upsert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of inserted, replaced and rejected records per upsert batch."""
    return upsert_report(
        read_table(spark, data_dir, "index_records"), RECORD_INDEX, "batch_id"
    )


def index_upsert_stream(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of records into a stored index and return its entries."""
    index = open_indexes(spark, work_dir).open_or_create("records", RECORD_INDEX)
    build_upsert_stream(
        read_table_stream(spark, data_dir, "index_records"), index
    ).drain()
    return _list_index_entries(index, "record_seq", "batch_id", "content")


def index_sync_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Embedder | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Sync an index with a stream of inserts, updates and deletes, and return its entries."""
    model = model or hashing_embedder(DIMENSION)
    index = open_email_index(open_indexes(spark, work_dir), model)
    build_sync_stream(
        read_table_stream(spark, data_dir, "emails"), index, "content", model
    ).drain()
    return _list_index_entries(index, "version", "title")


def index_sync_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Embedder | None = None,
    first_sync_at: str = "2024-03-15",
    work_dir: str | None = None,
) -> DataFrame:
    """Incrementally sync an index, embedding only new or changed content, and report the changes.

    A new index is first backfilled with the emails received before ``first_sync_at``. After that,
    each run reads only the files that no previous run has processed.
    """
    model = model or hashing_embedder(DIMENSION)
    index = open_email_index(open_indexes(spark, work_dir), model)
    if not index.table.segment_count:
        backfill = read_table(spark, data_dir, "emails").filter(
            before("received_at", first_sync_at)
        )
        sync_changes(index, backfill, "content", model)
    email_stream = read_table_stream(spark, data_dir, "emails")
    build_sync_stream(email_stream, index, "content", model, reuse_vectors=True).drain()
    return compare_versions(index, index.reopened(), "content")


def index_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the client-written index against the emails for missing, orphaned or stale entries."""
    emails = current_emails(read_table(spark, data_dir, "emails"))
    entries = RECORD_INDEX.resolve(read_table(spark, data_dir, "index_records")).rows
    findings = audit_index(
        emails.select("id", "version", *PAYLOAD),
        entries.select("id", "record_seq", *PAYLOAD),
        key="id",
        compared=PAYLOAD,
        text_column="content",
    )
    return findings.select("id", "finding", "version", "record_seq")


def index_cell_training(
    spark: SparkSession,
    data_dir: str,
    *,
    cells: CellSettings | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Cluster the index into cells and return each entry's cell and distance to its centroid."""
    index = open_indexes(spark, work_dir).open_or_create("records", RECORD_INDEX)
    cells = cells or CellSettings()
    had_cells = index.has_cells
    index.upsert(read_table(spark, data_dir, "index_records"), cells)
    if had_cells:
        index.build_cells(cells)
    return index.centres().with_distance(index.members()).select("id", CELL, "distance")


def index_model_migration_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Embedder | None = None,
    started_at: str = "2024-03-15",
    name: str = "migrated_records",
    work_dir: str | None = None,
) -> DataFrame:
    """Migrate an index to a new embedding model while upserts continue, and return its entries."""
    records = read_table(spark, data_dir, "index_records")
    before_cutoff = before("sent_at", started_at)
    model = model or hashing_embedder(384)
    indexes = open_indexes(spark, work_dir)
    index = (
        indexes.open(name)
        if indexes.exists(name)
        else indexes.create(name, RECORD_INDEX)
    )
    if index.store.properties.get("embedder") != model.backend.describe():
        index.upsert(records.filter(before_cutoff))
        migration = Migration(index, "content", model)
        migration.catch_up()
        index.upsert(records.filter(~before_cutoff))
        index = migration.switch()
    migrated = index.entries().rows.select(
        "id",
        "record_seq",
        F.when(before_cutoff, "migrated").otherwise("caught_up").alias("status"),
        F.array_size("text_vector").alias("dimensions"),
        norm("text_vector").alias("vector_norm"),
    )
    skipped = index.store.read("set_aside").select(
        "id", "record_seq", F.lit("no_content").alias("status")
    )
    return migrated.unionByName(skipped, allowMissingColumns=True)


def open_indexes(spark: SparkSession, work_dir: str | None) -> Indexes:
    return Indexes(spark, f"{resolve_work_dir(spark, work_dir)}/indexes")


def open_email_index(indexes: Indexes, model: Embedder) -> VectorIndex:
    return indexes.open_or_create(
        "emails", replace(EMAIL_INDEX, dimension=model.dimension)
    )


def _list_index_entries(index: VectorIndex, *columns: str) -> DataFrame:
    entries = index.reopened().entries().rows
    return entries.select("id", *columns, norm("text_vector").alias("vector_norm"))
