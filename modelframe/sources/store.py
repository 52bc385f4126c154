"""Versioned Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory, called a segment. A small numbered commit file then
lists the segments that make up each table. Readers use the latest commit, so a failed job leaves
the previous state intact, and a table can be overwritten while it is being read. This module
never deletes data; ``unused_segments`` lists the paths that a retention job may remove.
"""

import io
import json
import uuid
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelframe.sources.files import HadoopDirectory
from modelframe.sources.tables import empty_table

MAX_SEGMENTS = 16


class Store:
    """A snapshot of a store, the latest by default, plus this instance's uncommitted changes.

    A store supports one writer at a time. Commits from a stale snapshot are rejected.
    """

    # Parquet compression codec for new segments, unless the session configures one.
    codec: str | None = None

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.version = self._newest_version() if version is None else version
        manifest = (
            json.loads(self.folder.read(_commit_file(self.version)))
            if self.version
            else {}
        )
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._arrays: dict[str, str] = manifest.get("arrays", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self._arrays

    def at(self, version: int) -> "Store":
        """Return the snapshot at ``version``, which must not be newer than this one."""
        if not 1 <= version <= self.version:
            raise LookupError(f"{self.folder.path} has no version {version}")
        return Store(self.spark, self.folder.path, version)

    def declare(self, table: str, schema: StructType) -> None:
        """Register ``table`` as an empty table with the given schema."""
        self._tables[table] = {"schema": schema.jsonValue(), "segments": []}

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def locations(self, table: str) -> list[str]:
        """Return the table's segment paths, oldest first."""
        return [
            self.folder.locate(segment["folder"])
            for segment in self._tables[table]["segments"]
        ]

    def size(self, table: str) -> int:
        """Return the total size of the table's files in bytes."""
        return sum(segment["bytes"] for segment in self._tables[table]["segments"])

    def read(self, table: str, first_segment: int = 0) -> DataFrame:
        """Read the table with its stored schema, skipping segments before ``first_segment``."""
        schema = self.schema(table)
        locations = self.locations(table)[first_segment:]
        if not locations:
            return empty_table(self.spark, schema)
        file_format = self._tables[table].get("format", "parquet")
        return self.spark.read.schema(schema).format(file_format).load(locations)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed, and return the written rows."""
        if table not in self._tables:
            self.declare(table, rows.schema)
        columns = self.schema(table).names
        if rows.columns != columns and sorted(rows.columns) == sorted(columns):
            rows = rows.select(*columns)
        table_schema = self.schema(table).simpleString()
        input_schema = rows.schema.simpleString()
        if table_schema != input_schema:
            raise ValueError(
                f"cannot append {input_schema} to {table}, which holds {table_schema}"
            )
        self._tables[table]["segments"].append(self._write(table, rows))
        return self.read(table, -1)

    def undo_append(self, table: str) -> None:
        """Remove the last appended segment from the table metadata, for example if it is empty."""
        self._tables[table]["segments"].pop()

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows.

        A partitioned or non-Parquet table can be replaced again, but not appended to.
        """
        segment = self._write(table, rows, partition_by, file_format)
        self.declare(table, rows.schema)
        self._tables[table].update(segments=[segment], format=file_format)
        return self.read(table)

    def compact(
        self, table: str, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Merge the newest segments once there are too many, applying ``transform`` if given.

        A segment is skipped while it is larger than all newer segments combined, so each row is
        rewritten only a logarithmic number of times.
        """
        segments = self._tables[table]["segments"]
        sizes = [segment["bytes"] for segment in segments]
        candidate_indices = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        if len(segments) > MAX_SEGMENTS and candidate_indices:
            rows = self.read(table, candidate_indices[0])
            segments[candidate_indices[0] :] = [
                self._write(table, transform(rows) if transform else rows)
            ]

    def tables(self) -> list[str]:
        return list(self._tables)

    def put_array(self, name: str, array: np.ndarray) -> None:
        """Save an array of bounded size, such as model weights, alongside the tables."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, array=array)
        self._arrays[name] = f"data/{name}-{uuid.uuid4().hex}.npz"
        self.folder.publish(self._arrays[name], buffer.getvalue())

    def array(self, name: str) -> np.ndarray:
        return np.load(io.BytesIO(self.folder.read(self._arrays[name])))["array"]

    def clear(self) -> None:
        self.properties, self._tables, self._arrays = {}, {}, {}

    def adopt(self, subdir: str) -> None:
        """Replace all contents with those of the store in ``subdir``. No data is copied."""
        source_store = Store(self.spark, self.folder.locate(subdir))
        self.properties, self._tables = source_store.properties, source_store._tables
        self._arrays = {
            name: f"{subdir}/{file}" for name, file in source_store._arrays.items()
        }
        for table in self._tables.values():
            for segment in table["segments"]:
                segment["folder"] = f"{subdir}/{segment['folder']}"

    def commit(self) -> int:
        """Commit all staged changes atomically and return the new version number."""
        manifest = {
            "properties": self.properties,
            "tables": self._tables,
            "arrays": self._arrays,
        }
        self.folder.publish(
            _commit_file(self.version + 1), json.dumps(manifest).encode()
        )
        self.version += 1
        return self.version

    def unused_segments(self) -> list[str]:
        """Return paths not referenced by this version: superseded data and interrupted writes."""
        referenced_paths = {
            location for table in self._tables for location in self.locations(table)
        }
        referenced_paths.update(map(self.folder.locate, self._arrays.values()))
        existing_paths = {
            self.folder.locate(f"data/{name}") for name in self.folder.list("data")
        }
        return sorted(existing_paths - referenced_paths)

    def _write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> dict:
        segment_dir = f"data/{table}-{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(*partition_by).format(file_format)
        if self.codec and file_format == "parquet":
            codec = self.spark.conf.get(
                "spark.sql.parquet.compression.codec", self.codec
            )
            writer = writer.option("compression", codec)
        writer.save(self.folder.locate(segment_dir))
        return {"folder": segment_dir, "bytes": self.folder.size(segment_dir)}

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; gapless numbering avoids a file listing."""
        latest_version, step = 0, 1
        while step:
            if self.folder.exists(_commit_file(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version


def save_tables(
    spark: SparkSession, path: str, codec: str | None = None, **tables: DataFrame
) -> Store:
    """Replace the named tables of the store at ``path`` in one commit."""
    store = Store(spark, path)
    store.codec = codec
    for name, rows in tables.items():
        store.replace(name, rows)
    store.commit()
    return store


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"
