"""Streaming sinks: exactly-once append and upsert by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridegain.outputs import Outputs
from ridegain.session import is_local, with_defaults
from ridegain.sources.store import StoredTable

# State grows without bound, so store it on disk in RocksDB rather than on the heap.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_state_options(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return STATE_OPTIONS
    # Each shuffle partition opens its own state stores, and Spark's default partition count is sized for a cluster.
    return STATE_OPTIONS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job, with a `read` callback for its output table and an optional `prepare` hook."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    prepare: Callable[[], None] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering at `interval` (e.g. '5 minutes') or, if omitted, stopping once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        if self.prepare:
            self.prepare()
        # A query copies the session config on start, so the config can be restored afterwards.
        with with_defaults(self.spark, _get_state_options(self.spark)):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start().awaitTermination()
        return self.read()


def build_append_job(
    stream: DataFrame, outputs: Outputs, name: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends a stream to a Parquet table, whose commit log hides files from uncommitted batches."""
    path = f"{outputs.root}/{name}"
    writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
    return StreamJob(
        outputs.spark,
        writer.options(path=path, checkpointLocation=f"{path}_checkpoint"),
        lambda: outputs.spark.read.schema(stream.schema).parquet(path),
    )


def build_upsert_job(
    aggregated_df: DataFrame,
    table: StoredTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that upserts the groups updated by each micro-batch. Replaying a batch is idempotent.

    `transform` converts each batch of updated groups into rows of the target table.
    """
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: table.upsert(transform(df))
    )

    def read() -> DataFrame:
        table.create_if_missing()
        return table.read()

    return StreamJob(
        table.spark,
        writer.option("checkpointLocation", f"{table.path}_checkpoint"),
        read,
    )
