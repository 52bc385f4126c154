"""Stream execution with exactly-once processing, including for late and duplicate records."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelframe.plans.sizing import repartition_if_small
from modelframe.plans.workspace import materialize, ship_package
from modelframe.sources.store import Store
from modelframe.sources.tables import empty_table

# Name of both the retry table and the store property that holds its row count.
PENDING = "pending"


@dataclass(frozen=True)
class Stream:
    """A streaming source, its micro-batch handler and the path of its output store.

    Spark may replay a micro-batch after a failure, so ``handle`` must be idempotent.
    ``progress`` names the checkpoint directory under ``path``.
    """

    source: DataFrame
    handle: Callable[[DataFrame], object]
    path: str
    progress: str = "progress"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with an optional trigger, e.g. ``processingTime="1 minute"``.

        Pending records from the previous run are retried first.
        """
        spark = self.source.sparkSession
        ship_package(spark)
        if Store(spark, self.path).properties.get(PENDING):
            self.handle(empty_table(spark, self.source.schema))
        writer = self.source.writeStream.foreachBatch(
            lambda batch_df, _: self.handle(batch_df)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.path}/{self.progress}"
        ).start()

    def drain(self) -> Store:
        """Process all available input, stop, and return the store at ``path``."""
        self.start(availableNow=True).awaitTermination()
        spark = self.source.sparkSession
        if not Store(spark, self.path).version:
            # No input has arrived yet; run an empty batch to create the tables.
            self.handle(empty_table(spark, self.source.schema))
        return Store(spark, self.path)


def build_deduplicated_stream(
    source: DataFrame,
    keys: Sequence[str],
    event_time: str,
    path: str,
    process_batch: Callable[[DataFrame, Store], DataFrame | None],
) -> Stream:
    """Build a stream that deduplicates on ``keys`` and passes new records to ``process_batch``.

    ``process_batch`` stages its output in the store. The output and the seen keys are committed
    atomically, so a replay is a no-op. There is no watermark to drop late rows and no in-memory
    state: duplicates share an ``event_time``, so only keys in the batch's date range are read.

    ``process_batch`` may return the keys and ``error`` of transient failures. These records are
    queued in ``pending`` and retried on every later batch and restart until they succeed.
    """

    def handle_batch(batch_df: DataFrame) -> None:
        store = Store(batch_df.sparkSession, path)
        event_date = F.to_date(event_time).alias("day")
        new_records = batch_df.dropDuplicates(list(keys))
        if "seen" in store:
            min_date, max_date = (
                batch_df.select(event_date).agg(F.min("day"), F.max("day")).collect()[0]
            )
            seen = store.read("seen").filter(F.col("day").between(min_date, max_date))
            new_records = new_records.join(seen, list(keys), "left_anti")
        to_process = new_records.withColumn("_is_new", F.lit(True))
        if store.properties.get(PENDING):
            retries = store.read(PENDING).select(
                *batch_df.columns, F.lit(False).alias("_is_new")
            )
            to_process = to_process.unionByName(retries)
        to_process = materialize(repartition_if_small(to_process))
        records = to_process.drop("_is_new")
        if (failures := process_batch(records, store)) is not None:
            pending = store.replace(PENDING, records.join(failures, list(keys)))
            store.properties[PENDING] = pending.count()
        store.append(
            "seen",
            to_process.filter("_is_new")
            .select(*keys, event_date)
            .sortWithinPartitions("day"),
        )
        for table in store.tables():
            store.compact(table, _rebalance_by_day if table == "seen" else None)
        store.commit()

    return Stream(source, handle_batch, path)


def update_running_totals(
    store: Store, table: str, increments: DataFrame, keys: Sequence[str]
) -> None:
    """Add one batch's counts to a stored table of running totals."""
    if table in store:
        sums = [
            F.sum(name).alias(name) for name in increments.columns if name not in keys
        ]
        increments = store.read(table).unionByName(increments).groupBy(*keys).agg(*sums)
    store.replace(table, increments)


def _rebalance_by_day(seen: DataFrame) -> DataFrame:
    return seen.hint("rebalance", "day").sortWithinPartitions("day")
