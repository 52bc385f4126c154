"""Named, persistent vector indexes, updated by upserting on a primary key."""

import dataclasses
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelframe.functions.vectors import fingerprint, vector_validation_error
from modelframe.models.signature import Signature
from modelframe.operators.cell_search import RECALL, calibrate_probes, adaptive_search
from modelframe.operators.cells import CELL, CellSettings, Centres, train_cells
from modelframe.operators.vector_search import VectorTable, nearest
from modelframe.plans.ordering import latest
from modelframe.plans.sizing import broadcast_if_small
from modelframe.plans.workspace import materialize, materialize_if_nondeterministic
from modelframe.sources.keyed import COMMIT_COLUMN, DELETED_COLUMN, KeyedTable
from modelframe.sources.store import Store

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Recalibrate the probe count once changes exceed this fraction of the index size.
_RECALIBRATE_AFTER = 0.2


@dataclasses.dataclass(frozen=True)
class IndexSpec:
    """The DDL schema and column roles of an index.

    For duplicate keys, the record with the highest ``sequence_column`` is kept regardless of
    arrival order. Without a sequence column, upserts are last-write-wins.
    """

    schema: str
    primary_key: str
    vector_column: str
    dimension: int
    sequence_column: str | None = None

    def column_types(self) -> dict[str, str]:
        fields = StructType.fromDDL(self.schema)
        types = {field.name: field.dataType.simpleString() for field in fields}
        if types.get(self.vector_column) != "array<float>" or self.dimension < 1:
            raise ValueError(
                f"{self.vector_column} must be an array<float> of positive dimension"
            )
        if (
            not {self.primary_key, self.sequence_column or self.primary_key}
            <= types.keys()
        ):
            raise ValueError(
                "the primary key and the sequence column must be in the schema"
            )
        return types

    def screen(self, records: DataFrame) -> DataFrame:
        """Return the index columns plus a validation ``verdict``: valid or the rejection reason.

        Raises if columns are missing or have the wrong type. An integer key of a different width
        is allowed, and only records with out-of-range keys are rejected.
        """
        types = self.column_types()
        key = F.col(self.primary_key)
        key_type = types[self.primary_key]
        input_key_type = dict(records.dtypes).get(self.primary_key)
        if key_type in _INTEGER_TYPES and input_key_type in _INTEGER_TYPES:
            types[self.primary_key] = input_key_type
        Signature(types, {}).check(records)
        record_error = F.when(F.isnull(key), "null_key")
        record_error = record_error.when(
            F.isnull(key.try_cast(key_type)), "key_out_of_range"
        )
        if self.sequence_column:
            record_error = record_error.when(
                F.isnull(self.sequence_column), "null_sequence"
            )
        vector_error = vector_validation_error(self.vector_column, self.dimension)
        return records.select(
            *types,
            F.coalesce(record_error, vector_error, F.lit("valid")).alias("verdict"),
        )

    def accepted(self, validated_df: DataFrame) -> DataFrame:
        """Return the valid records from ``screen``, with the key cast to the index's key type."""
        key = F.col(self.primary_key).try_cast(self.column_types()[self.primary_key])
        valid_df = validated_df.filter(F.col("verdict") == "valid")
        return valid_df.drop("verdict").withColumn(self.primary_key, key)

    def resolve(self, records: DataFrame) -> VectorTable:
        """Validate and deduplicate ``records`` as an upsert would, without persisting them."""
        valid_df = self.accepted(self.screen(records))
        return self.vectors(latest(valid_df, [self.primary_key], self.sequence_column))

    def vectors(self, df: DataFrame) -> VectorTable:
        return VectorTable(df, self.primary_key, self.vector_column, self.dimension)


@dataclasses.dataclass(frozen=True)
class Indexes:
    """A catalog of named indexes under one root directory."""

    spark: SparkSession
    root: str

    def exists(self, name: str) -> bool:
        return "spec" in self._store(name).properties

    def create(self, name: str, spec: IndexSpec) -> "VectorIndex":
        """Create an empty index from ``spec``. Raises ``FileExistsError`` if the name is taken."""
        store = self._store(name)
        if "spec" in store.properties:
            raise FileExistsError(
                f"an index named {name!r} already exists in {self.root}"
            )
        if CELL in spec.column_types():
            raise ValueError(f"the column name {CELL!r} is reserved")
        store.properties.update(
            spec=dataclasses.asdict(spec), identity=uuid.uuid4().hex
        )
        index = VectorIndex(store)
        index.table.create(StructType.fromDDL(f"{spec.schema}, {CELL} int"))
        store.commit()
        return index

    def open(self, name: str, version: int | None = None) -> "VectorIndex":
        """Open the latest version of an index, or an earlier ``version`` since its creation."""
        store = self._store(name)
        if "spec" not in store.properties:
            raise LookupError(f"no index named {name!r} in {self.root}")
        snapshot = store if version is None else store.at(version)
        if snapshot.properties.get("identity") != store.properties["identity"]:
            raise LookupError(f"version {version} of {name!r} was dropped")
        return VectorIndex(snapshot)

    def open_or_create(self, name: str, spec: IndexSpec) -> "VectorIndex":
        index = self.open(name) if self.exists(name) else self.create(name, spec)
        if index.spec != spec:
            raise ValueError(f"the index {name!r} was created as {index.spec}")
        return index

    def drop(self, name: str) -> None:
        """Drop the index. Its files remain until a retention job removes the unused segments."""
        store = self.open(name).store
        store.clear()
        store.commit()

    def _store(self, name: str) -> Store:
        return Store(self.spark, f"{self.root}/{name}")


class VectorIndex:
    """An open index. Each change is one atomic commit, so readers never see partial writes."""

    def __init__(self, store: Store):
        self.store = store
        self.spec = IndexSpec(**store.properties["spec"])

    @property
    def version(self) -> int:
        return self.store.version

    @property
    def identity(self) -> str:
        """Unique ID that distinguishes this index from a dropped one with the same name."""
        return self.store.properties["identity"]

    @property
    def has_cells(self) -> bool:
        return "cells" in self.store.properties

    @property
    def table(self) -> KeyedTable:
        key = self.spec.primary_key
        sequence = self.spec.sequence_column or COMMIT_COLUMN
        return KeyedTable(
            self.store, "entries", key, sequence, CELL if self.has_cells else None
        )

    def reopened(self) -> "VectorIndex":
        """Return a new handle to the latest version of this index."""
        store = Store(self.store.spark, self.store.folder.path)
        if store.properties.get("identity") != self.identity:
            raise LookupError(f"the index at {store.folder.path} has been dropped")
        return VectorIndex(store)

    def entries(self) -> VectorTable:
        return self.spec.vectors(self.table.read().drop(CELL))

    def members(self) -> VectorTable:
        """Return the entries with their assigned ``cell``."""
        return self.spec.vectors(self.table.read())

    def refused(self) -> DataFrame:
        """Return the distinct records quarantined by upserts, each with its ``verdict``."""
        if "refused" not in self.store:
            return self.spec.screen(self.store.read("entries")).limit(0)
        return self.store.read("refused").drop("_fingerprint")

    def upsert(
        self, records: DataFrame, cell_settings: CellSettings | None = None
    ) -> int:
        """Insert or replace whole rows by key and return the number of changed keys.

        Invalid records are skipped and quarantined in ``refused``. Records that come directly
        from an embedding model are computed only once. If ``cell_settings`` is given and the index
        has no cells yet, they are built in the same write (see ``build_cells``).
        """
        validated_df = materialize_if_nondeterministic(self.spec.screen(records))
        valid_df = self.spec.accepted(validated_df).withColumn(
            DELETED_COLUMN, F.lit(False)
        )
        if not self.spec.sequence_column:
            self._refuse_conflicts(valid_df)
        any_quarantined = self._quarantine(
            validated_df.filter(F.col("verdict") != "valid")
        )
        should_build_cells = cell_settings is not None and not self.has_cells
        if should_build_cells and not self.table.segment_count:
            clustered_df = self._divided(
                materialize(self.winners(valid_df)), cell_settings
            )
            num_changed = self.table.apply(clustered_df)
            self._calibrate()
        else:
            num_changed = self.stage(self.winners(valid_df))
            if should_build_cells:
                self._stage_cells(cell_settings)
        if num_changed or any_quarantined or should_build_cells:
            self.store.commit()
        return num_changed

    def delete(self, keys: DataFrame) -> int:
        """Delete entries. ``keys`` must contain the primary key and the sequence column, if any."""
        types = self.spec.column_types()
        required_columns = [self.spec.primary_key]
        if self.spec.sequence_column:
            required_columns.append(self.spec.sequence_column)
        typed_keys = keys.select(
            *(F.col(name).try_cast(types[name]) for name in required_columns)
        ).dropna()
        empty_df = self.store.read("entries").select(*types).limit(0)
        tombstones = empty_df.unionByName(typed_keys, allowMissingColumns=True)
        num_changed = self.stage(
            self.winners(tombstones.withColumn(DELETED_COLUMN, F.lit(True)))
        )
        self.store.commit()
        return num_changed

    def winners(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, if it is newer than the stored record."""
        return self.table.winners(changes)

    def stage(self, latest_changes: DataFrame) -> int:
        """Stage ``latest_changes`` for the next commit, assigning new vectors to existing cells."""
        if not self.has_cells:
            return self.table.apply(
                latest_changes.withColumn(CELL, F.lit(None).cast("int"))
            )
        num_changed = self.table.apply(
            self.centres().assign(self.spec.vectors(latest_changes)).rows
        )
        cell_stats = self.store.properties["cells"]
        cell_stats["changes"] += num_changed
        if cell_stats["changes"] > _RECALIBRATE_AFTER * cell_stats["entries"]:
            self._calibrate()
        return num_changed

    def compact(self) -> None:
        """Rewrite the index as a single segment so that reads do not need a join."""
        self.table.rewrite(self.table.read_with_tombstones())
        self.store.commit()

    def build_cells(self, settings: CellSettings | None = None) -> None:
        """Cluster the entries into cells and store them by cell, for use by ``search_cells``.

        Upserts maintain the cell assignments. Rebuild once the index has grown severalfold.
        """
        self._stage_cells(settings or CellSettings())
        self.store.commit()

    def centres(self) -> Centres:
        if not self.has_cells:
            raise LookupError("the index has no cells yet; call build_cells first")
        num_cells = self.store.properties["cells"]["count"]
        return Centres(
            self.store.read("centres"), num_cells, self.store.array("regions")
        )

    def search(
        self,
        queries: VectorTable,
        k: int,
        metric: str = "euclidean",
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Run an exact top-k search on keys and vectors, then join ``columns`` onto the matches."""
        entries = self.entries()
        matches = nearest(entries.keeping(), queries, k, metric)
        if not columns:
            return matches
        payload = entries.rows.select(entries.key, *columns)
        return payload.join(broadcast_if_small(materialize(matches)), entries.key)

    def search_cells(
        self,
        queries: VectorTable,
        k: int,
        columns: Sequence[str] = (),
        recall: float = RECALL,
    ) -> DataFrame:
        """Run an approximate Euclidean search that probes only each query's nearest cells."""
        members = self.members().keeping(CELL, *columns)
        centroids = self.centres()
        probes = self.store.properties["cells"]["probes"]
        matches = adaptive_search(members, centroids, probes, queries, k, recall)
        exploded_df = matches.select(
            "*", F.posexplode("neighbors").alias("rank", "_neighbor")
        )
        ranked_df = exploded_df.withColumn("rank", F.col("rank") + 1)
        return ranked_df.select("*", "_neighbor.*").drop("neighbors", "_neighbor")

    def _stage_cells(self, settings: CellSettings) -> None:
        clustered_df = self._divided(self.table.read_with_tombstones(), settings)
        self.table.rewrite(clustered_df)
        self._calibrate()

    def _divided(self, df: DataFrame, settings: CellSettings) -> DataFrame:
        """Train and stage new centroids, and return ``df`` with its cell assignments."""
        centroids, means = train_cells(
            self.spec.vectors(df.filter(~F.col(DELETED_COLUMN))), settings
        )
        self.store.replace("centres", means.table)
        self.store.put_array("regions", means.regions)
        self.store.properties["cells"] = {"count": means.count}
        return centroids.assign(self.spec.vectors(df)).rows

    def _calibrate(self) -> None:
        members = self.members()
        num_entries = members.rows.count()
        probes = calibrate_probes(members, num_entries, self.centres())
        self.store.properties["cells"].update(
            entries=num_entries, probes=probes, changes=0
        )

    def _quarantine(self, invalid_df: DataFrame) -> bool:
        key = self.spec.primary_key
        if dict(invalid_df.dtypes)[key] in _INTEGER_TYPES:
            invalid_df = invalid_df.withColumn(key, F.col(key).cast("long"))
        hashed_df = invalid_df.withColumn(
            "_fingerprint", fingerprint(*invalid_df.columns)
        )
        new_records = hashed_df.dropDuplicates(["_fingerprint"])
        if "refused" in self.store:
            new_records = new_records.join(
                self.store.read("refused"), "_fingerprint", "left_anti"
            )
        appended_df = self.store.append(
            "refused", new_records.select(*hashed_df.columns)
        )
        if appended_df.isEmpty():
            self.store.undo_append("refused")
            return False
        self.store.compact("refused")
        return True

    def _refuse_conflicts(self, records: DataFrame) -> None:
        row_hash = fingerprint(*records.columns)
        by_key = records.groupBy(self.spec.primary_key)
        conflicts = by_key.agg(
            (F.min(row_hash) != F.max(row_hash)).alias("differs")
        ).filter("differs")
        if (example := conflicts.first()) is not None:
            raise ValueError(
                f"key {example[0]} has differing records but no sequence column"
            )
