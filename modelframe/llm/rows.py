"""Helpers for identifying rows across shuffles and reading bounded amounts of data."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframe.llm.ragged import run_offsets
from modelframe.plans.joins import LookupTable

_SIGN_BIT = -(1 << 63)


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a 16-byte row key from the integer id and a hash of the content columns.

    Keys sort in id order with nulls last, so a group's minimum key contains its minimum id.
    Unlike generated ids, keys are stable across task retries.
    """
    unsigned_id = F.col(id_column).cast("long").bitwiseXOR(F.lit(_SIGN_BIT))
    id_hex = F.coalesce(F.lpad(F.hex(unsigned_id), 18, "0"), F.lit("F" * 18))
    fingerprint = F.shiftrightunsigned(F.xxhash64(*content_columns), 8)
    return F.unhex(F.concat(id_hex, F.lpad(F.hex(fingerprint), 14, "0")))


def id_from_key(key: str | Column) -> Column:
    """Extract the original id from a ``row_key``."""
    unsigned_id = F.conv(F.hex(F.substring(key, 2, 8)), 16, -10).cast("long")
    return F.when(
        F.substring(key, 1, 1) == F.lit(b"\0"), unsigned_id.bitwiseXOR(F.lit(_SIGN_BIT))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join ``df`` to ``results_df``, which must be materialized and unique on ``key``.

    Unmatched rows get nulls.
    """
    join_key = unique_column_name(df, "_key")
    result_columns = [column for column in results_df.columns if column != "key"]
    keyed_df = df.withColumn(join_key, key).drop(*result_columns)
    return (
        LookupTable(results_df.withColumnRenamed("key", join_key), join_key)
        .attach(keyed_df)
        .drop(join_key)
    )


def uniform(*columns: str | Column) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def excerpt(text: Column, size: int, relative_offset: Column) -> Column:
    """Extract ``size`` bytes from a binary column at a ``relative_offset`` in [0, 1)."""
    num_positions = F.greatest(F.octet_length(text) - size + 1, F.lit(1))
    return F.substring(text, (relative_offset * num_positions).cast("int") + 1, size)


def collect_bounded(df: DataFrame, limit: int, param_name: str) -> list:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"found more than {limit} values; raise {param_name} if that is intended"
        )
    return rows


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``column`` so that no group is split across batches."""
    buffer = None
    for batch in batches:
        if batch.num_rows:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            last_group_start = run_offsets(buffer[column].to_numpy())[-2]
            if last_group_start:
                yield buffer[:last_group_start]
                buffer = buffer[last_group_start:]
    if buffer is not None:
        yield buffer
