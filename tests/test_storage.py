"""Tests for stores, catalog tables and the model registry."""

import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelframe.models.backend import Backend
from modelframe.models.registry import Registry
from modelframe.models.signature import Signature
from modelframe.models.softmax import SoftmaxClassifier
from modelframe.models.standins import address_client
from modelframe.operators.agents import REQUEST_SIGNATURE, Agent
from modelframe.sources.catalog import Database
from modelframe.sources.store import MAX_SEGMENTS, Store, save_tables
from tests.support import rows


def test_changes_are_visible_only_after_commit(spark, tmp_path):
    store = save_tables(spark, tmp_path, numbers=spark.range(2))
    store.replace(
        "numbers", store.read("numbers").select((F.col("id") + 5).alias("id"))
    )
    store.append("more", spark.range(1))
    assert rows(Store(spark, tmp_path).read("numbers")) == [(0,), (1,)]
    assert "more" not in Store(spark, tmp_path)

    store.commit()
    assert rows(Store(spark, tmp_path).read("numbers")) == [(5,), (6,)]
    first_snapshot = Store(spark, tmp_path, version=1)
    assert rows(first_snapshot.read("numbers")) == [(0,), (1,)]
    assert store.unused_segments() == first_snapshot.locations("numbers")


def test_commit_rejects_stale_writer(spark, tmp_path):
    writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    writer.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()


def test_store_opens_latest_version(spark, tmp_path):
    assert [Store(spark, tmp_path).commit() for _ in range(20)] == list(range(1, 21))


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = save_tables(spark, tmp_path, numbers=spark.range(2))
    with pytest.raises(ValueError, match="cannot append"):
        store.append("numbers", spark.range(2).toDF("other"))


def test_append_resolves_columns_by_name(spark, tmp_path):
    store = save_tables(spark, tmp_path, pairs=spark.sql("SELECT 1 AS a, 2 AS b"))
    assert rows(store.append("pairs", spark.sql("SELECT 4 AS b, 3 AS a"))) == [(3, 4)]


def test_compaction_merges_only_small_segments(spark, tmp_path):
    store = save_tables(spark, tmp_path, numbers=spark.range(100, 100_000))
    (large_segment,) = store.locations("numbers")
    for i in range(MAX_SEGMENTS):
        store.append("numbers", spark.range(i, i + 1, numPartitions=1))
        store.compact("numbers")
    assert store.locations("numbers")[:-1] == [large_segment]
    assert store.read("numbers").distinct().count() == 99_900 + MAX_SEGMENTS


def test_single_partition_can_be_read_directly(spark, tmp_path):
    store = Store(spark, tmp_path / "with space")
    df = spark.createDataFrame([(1, "ita"), (2, "fra")], "id int, language string")
    assert rows(store.replace("texts", df, partition_by=["language"])) == rows(df)
    assert rows(
        spark.read.parquet(str(Path(*store.locations("texts"), "language=fra")))
    ) == [(2,)]


def test_catalog_tables_are_overwritten_in_target_database(spark, tmp_path):
    database = Database.ensure(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "it's here")
    )
    database.overwrite("numbers", spark.range(5))
    assert rows(database.overwrite("numbers", spark.range(1))) == [(0,)]
    assert rows(database.read(f"spark_catalog.{database.name}.numbers")) == [(0,)]
    assert spark.catalog.currentDatabase() == "default"


def test_every_model_version_can_be_reloaded(spark, tmp_path):
    registry = Registry(spark, tmp_path)
    agents = [
        Agent("chat", prompt, ["a.b.c"], address_client()) for prompt in ("Hi.", None)
    ]
    assert [registry.save("helper", agent, REQUEST_SIGNATURE) for agent in agents] == [
        1,
        2,
    ]
    assert registry.load("helper", 1).model == agents[0]
    latest = registry.load("helper")
    assert (latest.version, latest.model, latest.signature) == (
        2,
        agents[1],
        REQUEST_SIGNATURE,
    )
    with pytest.raises(LookupError):
        registry.load("nobody")


def test_weights_are_reloaded_exactly(spark, tmp_path):
    registry = Registry(spark, tmp_path)
    weights = np.random.default_rng(0).random((50, 2))
    registry.save("linear", SoftmaxClassifier(["a", "b"], weights), Signature({}, {}))
    assert np.array_equal(registry.load("linear").model.weights, weights)


def test_registry_rejects_unserializable_model(spark, tmp_path):
    registry = Registry(spark, tmp_path)
    with pytest.raises(ValueError, match="top level"):
        registry.save("nameless", Backend(lambda: len), Signature({}, {}))
    assert "nameless" not in registry


def test_signature_validates_columns_and_merges_parameters(spark):
    example_df = spark.createDataFrame([("hello",)], "text string")
    signature = Signature.infer(
        example_df, example_df.toDF("translation"), {"src": "en", "tgt": "it"}
    )
    signature.check(example_df.withColumn("extra", F.lit(1)))
    assert signature.resolve({"tgt": "fr", "src": None}) == {"src": "en", "tgt": "fr"}
    assert signature.resolve() == {"src": "en", "tgt": "it"}
    for invalid_df in (spark.range(1), spark.range(1).toDF("text")):
        with pytest.raises(ValueError, match="text must be string"):
            signature.check(invalid_df)
    for overrides in ({"Tgt": "fr"}, {"tgt": 5}):
        with pytest.raises(ValueError, match="parameter"):
            signature.resolve(overrides)
