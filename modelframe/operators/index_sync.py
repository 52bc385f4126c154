"""Sync a vector index with its source table, and report on changes and discrepancies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.functions.text import digest
from modelframe.functions.vectors import is_valid_vector
from modelframe.models.embedding import Embedder
from modelframe.operators.vector_index import IndexSpec, VectorIndex
from modelframe.plans.sizing import broadcast_if_small
from modelframe.plans.workspace import materialize
from modelframe.sources.keyed import DELETED_COLUMN


def sync_changes(
    index: VectorIndex,
    changes: DataFrame,
    text_column: str,
    model: Embedder,
    reuse_vectors: bool = True,
) -> int:
    """Apply a change log to the index and return the number of changed keys.

    ``changes`` has all index columns except the vector, and optionally ``deleted``. A delete
    or null text removes the entry. Superseded changes are not embedded. With ``reuse_vectors``,
    unchanged text keeps its stored vector, at the cost of reading the index.
    """
    spec = index.spec
    if model.dimension != spec.dimension:
        raise ValueError(
            f"the index has {spec.dimension} dimensions, not {model.dimension}"
        )
    index_embedder = index.store.properties.setdefault(
        "embedder", model.backend.describe()
    )
    if index_embedder != model.backend.describe():
        raise ValueError(f"the index holds vectors of another model, {index_embedder}")
    is_deleted = F.isnull(text_column)
    if "deleted" in changes.columns:
        is_deleted = is_deleted | F.col("deleted").eqNullSafe(True)
    columns = [name for name in spec.column_types() if name != spec.vector_column]
    latest = index.winners(changes.select(*columns, is_deleted.alias(DELETED_COLUMN)))
    latest = latest.withColumn(
        "_text", F.when(~F.col(DELETED_COLUMN), F.col(text_column))
    )

    if reuse_vectors and index.table.segment_count:
        latest = _with_reused_vectors(materialize(latest), index, text_column)
    else:
        latest = latest.withColumn("_kept", F.lit(None).cast("array<float>"))
    embedded = latest.withColumn(
        "_new", model(F.when(F.isnull("_kept"), F.col("_text")))
    )
    vector = require_valid_vector(F.coalesce("_kept", "_new"), spec)
    changed_count = index.stage(embedded.withColumn(spec.vector_column, vector))
    if changed_count:
        index.store.commit()
    return changed_count


def require_valid_vector(vector: Column, spec: IndexSpec) -> Column:
    """Return ``vector``, failing the job if search would silently skip it. Deletes are exempt."""
    error = F.raise_error(
        F.format_string("no usable embedding for key %s", spec.primary_key)
    )
    return F.when(
        F.col(DELETED_COLUMN) | is_valid_vector(vector, spec.dimension), vector
    ).otherwise(error)


def compare_versions(
    before: VectorIndex, after: VectorIndex, text_column: str
) -> DataFrame:
    """Diff two index snapshots, returning old_version, new_version and ``action`` for each key.

    The action is insert, delete, unchanged, metadata (same text) or reembed.
    """
    key = after.spec.primary_key

    def read_versions(index: VectorIndex, prefix: str) -> DataFrame:
        version = F.col(index.spec.sequence_column).alias(f"{prefix}_version")
        return index.entries().rows.select(
            key, version, digest(text_column).alias(f"{prefix}_text")
        )

    action = (
        F.when(F.isnull("old_version"), "insert")
        .when(F.isnull("new_version"), "delete")
        .when(F.col("old_version") == F.col("new_version"), "unchanged")
        .when(F.col("old_text") == F.col("new_text"), "metadata")
        .otherwise("reembed")
    )
    joined = read_versions(before, "old").join(read_versions(after, "new"), key, "full")
    return joined.select(key, "old_version", "new_version", action.alias("action"))


def audit_index(
    source: DataFrame,
    entries: DataFrame,
    key: str,
    compared: Sequence[str],
    text_column: str,
) -> DataFrame:
    """Reconcile an index with its source and return mismatched keys with their other columns.

    The ``finding`` is missing (has text but no entry), orphan (entry without source row) or
    stale (``compared`` columns differ). Digests are shuffled in place of those columns.
    """
    source_digests = source.withColumns(
        {"_source": digest(*compared), "_indexable": F.isnotnull(text_column)}
    ).drop(*compared)
    entry_digests = entries.withColumn("_entry", digest(*compared)).drop(*compared)
    finding = (
        F.when(F.isnull("_source"), "orphan")
        .when(F.isnull("_entry") & F.col("_indexable"), "missing")
        .when(F.col("_source") != F.col("_entry"), "stale")
    )
    return (
        source_digests.join(entry_digests, key, "full")
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
        .drop("_source", "_entry", "_indexable")
    )


def upsert_report(records: DataFrame, spec: IndexSpec, call_column: str) -> DataFrame:
    """Count the distinct records inserted, replaced and rejected per upsert call.

    A key's first valid record is an insert and all later ones are replacements. Both are counted
    by aggregation, so hot keys do not cause skew.
    """
    key = spec.primary_key
    sequence_column = spec.sequence_column
    is_valid = F.col("valid")
    distinct_records = materialize(
        spec.screen(records)
        .select(
            key,
            sequence_column,
            call_column,
            (F.col("verdict") == "valid").alias("valid"),
        )
        .distinct()
    )
    insert_counts = (
        distinct_records.filter(is_valid)
        .groupBy(key)
        .agg(F.min_by(call_column, sequence_column).alias(call_column))
        .groupBy(call_column)
        .agg(F.count("*").alias("inserted"))
    )
    totals = distinct_records.groupBy(call_column).agg(
        F.count_if(is_valid).alias("accepted"), F.count_if(~is_valid).alias("refused")
    )
    status = (
        F.when(F.col("refused") == 0, "success")
        .when(F.col("accepted") == 0, "failure")
        .otherwise("partial")
    )
    return (
        totals.join(insert_counts, call_column, "left")
        .fillna(0, ["inserted"])
        .select(
            call_column,
            "inserted",
            (F.col("accepted") - F.col("inserted")).alias("replaced"),
            "refused",
            status.alias("status"),
        )
    )


def _with_reused_vectors(
    changes: DataFrame, index: VectorIndex, text_column: str
) -> DataFrame:
    """Add ``_kept``: the stored vector for each row whose ``_text`` is unchanged."""
    join_keys = [index.spec.primary_key, "_text_digest"]
    keyed = changes.withColumn(
        "_text_digest", digest(F.col("_text").alias(text_column))
    )
    stored = index.entries().rows.select(
        join_keys[0],
        digest(text_column).alias(join_keys[1]),
        F.col(index.spec.vector_column).alias("_kept"),
    )
    reusable = stored.join(
        broadcast_if_small(keyed.select(*join_keys)), join_keys, "left_semi"
    )
    return keyed.join(reusable.hint("merge"), join_keys, "left")
