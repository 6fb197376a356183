"""Start streaming jobs and replay stored tables through them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketline.filesystem import HadoopPath, join_uri
from basketline.scratch import scratch_area, new_scratch_path
from basketline.session import bounded_tasks
from basketline.sources.inputs import stream_inbox
from basketline.sources.warehouse import Warehouse

BatchHandler = Callable[[Warehouse, DataFrame, int], None]

# Use the RocksDB state store, with bounded memory usage on each executor.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def start_job(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` to ``handler``.

    The handler must be idempotent, since the last batch may be reprocessed. The query triggers
    at the interval ``every``, or processes all available data and stops if ``every`` is None.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_area(batch_df.sparkSession):
            handler(warehouse.in_session(batch_df.sparkSession), batch_df, batch_id)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", join_uri(warehouse.root, "_checkpoints", name))
        .trigger(**trigger)
        .start()
    )


def replay(
    job: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    tables: Sequence[tuple[DataFrame, str]],
    deliveries: int = 3,
) -> None:
    """Backfill a streaming job from ``tables``, given as (DataFrame, arrival time column) pairs.

    Each table is split into ``deliveries`` equal time intervals. The job is called with the
    warehouse and one stream per table, and resumed from its checkpoint after every delivery.
    """
    inboxes = [_Inbox(df, arrival_col, deliveries) for df, arrival_col in tables]
    for delivery_index in range(deliveries):
        for inbox in inboxes:
            inbox.deliver(delivery_index)
        job(warehouse, *(inbox.stream for inbox in inboxes)).awaitTermination()


class _Inbox:
    """A streaming source directory that receives a staged table one delivery partition at a time."""

    def __init__(self, df: DataFrame, arrival_col: str, deliveries: int):
        self._spark = df.sparkSession
        self._waiting, self._inbox = new_scratch_path(
            self._spark, "waiting"
        ), new_scratch_path(self._spark, "inbox")
        min_ts, max_ts = (
            df.agg(agg_fn(arrival_col)).scalar() for agg_fn in (F.min, F.max)
        )
        elapsed, duration = (
            F.timestamp_diff("SECOND", min_ts, ts)
            for ts in (F.col(arrival_col), max_ts)
        )
        staged_df = df.withColumn(
            "delivery", F.floor(elapsed * deliveries / (duration + 1))
        )
        with bounded_tasks(self._spark):
            staged_df.write.parquet(self._waiting, partitionBy="delivery")
        HadoopPath(self._spark, self._inbox).make_folder()
        self.stream = stream_inbox(self._spark, self._inbox, df.schema)

    def deliver(self, delivery_index: int) -> None:
        partition_path = HadoopPath(
            self._spark, join_uri(self._waiting, f"delivery={delivery_index}")
        )
        if partition_path.exists():
            partition_path.move_to(join_uri(self._inbox, str(delivery_index)))
