"""Test shared query plan helpers for correctness under skew and across execution strategies."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from modelframe.plans.joins import LookupTable, compute_on_distinct, salted_join
from modelframe.plans.ordering import latest, top_n_per_group, with_position
from modelframe.plans.sizing import BROADCAST_BYTES_KEY, fits_broadcast
from modelframe.plans.workspace import get_shared_dir
from tests.support import get_executed_plan, rows, settings


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 50 != 1, F.col("id") % 1000
    )
    return spark.range(30_000, numPartitions=16).withColumn("key", key.cast("int"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, skewed, either_plan, how):
    lookup_df = spark.range(1, 900, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("value")
    )
    assert rows(LookupTable(lookup_df, "key").attach(skewed, how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(1000).select(F.col("id").alias("key"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed, lookup_df, ["key"], "inner")
        rows_per_partition = Counter(
            rows(joined_df.filter("key = 7").select(F.spark_partition_id()))
        )
        assert "Broadcast" not in get_executed_plan(joined_df)
    assert max(rows_per_partition.values()) <= rows_per_partition.total() / 2


def test_fits_broadcast_measures_bytes_not_rows(spark):
    wide_df = spark.range(2).select(F.array(F.repeat(F.lit("x"), 5000)).alias("texts"))
    with settings(spark, {BROADCAST_BYTES_KEY: 4000}):
        assert fits_broadcast(spark.range(100))
        assert fits_broadcast(wide_df.limit(0))
        assert not fits_broadcast(wide_df)


def test_compute_on_distinct_reuses_result_for_duplicate_keys(skewed, either_plan):
    result_df = compute_on_distinct(
        skewed, ["key"], lambda df: df.withColumn("drawn", F.uuid())
    )
    assert result_df.count() == result_df.dropna(subset="drawn").count() == 30_000
    assert (
        result_df.select("drawn").distinct().count()
        == skewed.select("key").distinct().count()
    )


def test_latest_returns_entire_row_including_nulls(spark):
    changes = [
        (1, 1, "old"),
        (1, 3, None),
        (1, 2, "middle"),
        (2, 1, "only"),
        (2, 1, "only"),
    ]
    df = spark.createDataFrame(changes, "id int, version int, text string")
    assert rows(latest(df, ["id"], "version")) == [(1, 3, None), (2, 1, "only")]


def test_top_n_per_group_returns_same_rows_with_few_groups(skewed):
    default_df = top_n_per_group(skewed, ["key"], [F.desc("id")], 3)
    few_groups_df = top_n_per_group(skewed, ["key"], [F.desc("id")], 3, few_groups=True)
    assert rows(default_df) == rows(few_groups_df)
    assert "3, Partial" in get_executed_plan(
        default_df
    ) and "3, Partial" in get_executed_plan(few_groups_df)


def test_positions_are_consecutive_across_partitions(spark):
    values = random.Random(4).sample(range(10**6), 5000)
    df = spark.createDataFrame([(value,) for value in values], "value int")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df, count = with_position(df, "value")
    assert numbered_df.rdd.getNumPartitions() > 1 and count == 5000
    assert rows(numbered_df, "position", "value") == list(enumerate(sorted(values)))


def test_get_shared_dir_uses_session_checkpoint_config():
    checkpoint_dirs = []
    fake_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    fake_session = SimpleNamespace(sparkContext=fake_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session)
    fake_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert [get_shared_dir(fake_session)] == checkpoint_dirs == ["hdfs:///shared"]
