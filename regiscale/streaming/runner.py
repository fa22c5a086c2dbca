"""Run a streaming query over delivery files in micro-batches.

After a failure, Spark replays a micro-batch with the same batch ID and rows. All writes are keyed by batch ID and are
idempotent, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.session import temporary_default_settings
from regiscale.sources.versions import Version

# There is no watermark, so state grows without bound and must be stored on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings. Without an ``interval`` (e.g. ``"5 minutes"``), the query stops once caught up."""

    files_per_batch: int = 1000
    interval: str | None = None


CATCH_UP_PACE = Pace()


def format_batch_name(batch_id: int) -> str:
    return f"batch_{batch_id:012d}"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears, however late its duplicates arrive.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them before the
    shuffle. A row is new if and only if its earliest and latest batch timestamps are equal.
    """
    grouped = stream_df.withColumn("batch_time", F.current_timestamp()).groupBy(
        stream_df.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def run_stream(
    stream_df: DataFrame,
    target: Version,
    pace: Pace,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Pass each micro-batch's new or updated rows to ``handler``, resuming from the checkpoint in ``target``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() evaluates every partition, which commits its state even if a replayed batch has nothing left to write.
        batch_df.persist()
        try:
            if batch_df.count():
                handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = (
        {"availableNow": True}
        if pace.interval is None
        else {"processingTime": pace.interval}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with temporary_default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        query = writer.option(
            "checkpointLocation", (target.folder / "run/stream").path
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
