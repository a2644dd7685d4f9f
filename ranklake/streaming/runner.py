"""Helpers for starting streaming jobs."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ranklake.session import default_settings, get_task_slots
from ranklake.sources.appends import BatchAppender
from ranklake.sources.lake import Lake
from ranklake.sources.snapshots import SnapshotTable

# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, Any]
EVERY_MINUTE: Trigger = {"processingTime": "60 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Late records are always accepted, so state is never evicted. RocksDB keeps it off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_job(
    stream: DataFrame,
    lake: Lake,
    job: str,
    trigger: Trigger,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to `process_batch`, checkpointing under the job name.

    The checkpoint shares its directory with the job's commit markers, so that neither is reset without the other.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # Each shuffle partition has its own state store, so there should be about one per task slot.
    settings = _STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(get_task_slots(stream.sparkSession))
    }
    with default_settings(stream.sparkSession, settings):
        return writer.start(checkpointLocation=lake.progress(job))


def append_batches(
    stream: DataFrame,
    lake: Lake,
    job: str,
    trigger: Trigger,
    write_batch: Callable[[DataFrame, Lake], None],
) -> StreamingQuery:
    """Append the output of `write_batch` to the lake exactly once per micro-batch; see `BatchAppender.append`."""
    appender = BatchAppender(stream.sparkSession, lake, job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not appender.append(
            batch_id, lambda staging: write_batch(batch_df, staging)
        ):
            # A replayed batch's output is already committed, but its state is saved only if the batch is executed.
            batch_df.write.format("noop").mode("append").save()

    return start_job(stream, lake, job, trigger, process_batch)


def materialize_aggregate(
    aggregate_df: DataFrame,
    lake: Lake,
    table_name: str,
    trigger: Trigger,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """After each micro-batch, apply `finalize` to the complete streaming aggregate and publish it as `table_name`."""
    table = SnapshotTable(aggregate_df.sparkSession, lake.table(table_name))
    return start_job(
        aggregate_df,
        lake,
        table_name,
        trigger,
        lambda df, _: table.publish(finalize(df)),
        "complete",
    )
