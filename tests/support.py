"""Shared test helpers."""

import importlib
import math
import os
import re
import threading
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from modelframe.plans.sizing import BROADCAST_BYTES_KEY
from modelframe.plans.workspace import get_shared_dir
from modelframe.sources.tables import SCHEMAS, create_local_dataframe

NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES_KEY: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_FINISHED_FILE_PATTERN = re.compile(r"shuffle_\w+\.data|part-\d+")


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def disk_use(spark):
    """Yield a function that returns the shuffle and checkpoint bytes written in this context."""
    sc = spark.sparkContext
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    block_manager = (
        sc._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    directories = [shared_dir, *map(str, block_manager.localDirs())]
    file_sizes = {}
    stop_event = threading.Event()

    def scan_disk_usage():
        for directory in directories:
            for dirpath, _, filenames in os.walk(directory):
                for filename in filter(_FINISHED_FILE_PATTERN.fullmatch, filenames):
                    with suppress(FileNotFoundError):
                        file_sizes[dirpath, filename] = (
                            Path(dirpath, filename).stat().st_size
                        )
        return sum(list(file_sizes.values()))

    # Spark deletes these files on garbage collection, so poll to record them as they appear.
    def poll_disk_usage():
        while not stop_event.wait(0.5):
            scan_disk_usage()

    baseline_bytes = scan_disk_usage()
    poll_thread = threading.Thread(target=poll_disk_usage)
    poll_thread.start()
    try:
        yield lambda: scan_disk_usage() - baseline_bytes
    finally:
        stop_event.set()
        poll_thread.join()


def run_sql(data_dir, query: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def read_reference_sql(job) -> str | None:
    """Return the job's reference DuckDB query, or None if it has no exact SQL equivalent."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


def assert_matches_sql(result_df: DataFrame, data_dir, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(plain, records), key=_sort_key) for records in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(plain, selected_df.collect()), key=_sort_key)


def write_table(
    spark, data_dir, name: str, records: list[dict], schema: str | None = None
) -> str:
    """Write records as a Parquet input table, filling missing columns with nulls."""
    df = create_local_dataframe(spark, records, schema or SCHEMAS[name])
    df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def evaluate_expression(spark, expression, schema: str, inputs: list[tuple]) -> list:
    """Evaluate an expression on each row and return the results in input order."""
    indexed_rows = [(i, *row) for i, row in enumerate(inputs)]
    df = spark.createDataFrame(indexed_rows, f"number int, {schema}")
    return [value for _, value in rows(df.select("number", expression))]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def plain(value):
    """Recursively convert Rows and dicts to tuples so Spark and DuckDB values are comparable."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    return list(map(plain, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    return (0, 0) if value is None else (1, value)


def _close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
