"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyripple.sources.store import PARQUET_OPTIONS, RunTable
from skyripple.sources.tables import SCHEMAS

Trigger = Mapping[str, object]
# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}
# Compaction fan-in: each micro-batch adds a run to its table, and this many are merged at a time.
RUNS_PER_MERGE = 16
# Approximate micro-batch size when processing a backlog. Files are read in arrival order.
BATCH_BYTES = 128 * 2**20


def read_feed(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_bytes_per_batch: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)


def _create_stream_writer(
    stream: DataFrame, root: str, trigger: Trigger
) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{root}/progress").trigger(
        **trigger
    )


def start_update_stream(
    table: RunTable,
    stream: DataFrame,
    update_fn: Callable[[DataFrame, int], object],
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Call `update_fn` with each micro-batch and its ID. A restart may replay the last batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_fn(batch_df, batch_id)
        table.merge_recent(RUNS_PER_MERGE)

    return (
        _create_stream_writer(stream, table.root, trigger)
        .outputMode(mode)
        .foreachBatch(process_batch)
        .start()
    )


def start_merge_stream(
    table: RunTable,
    stream: DataFrame,
    merge_fn: Callable[[DataFrame, str], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Like `start_update_stream`, but for additive merges that are not idempotent.

    `merge_fn` must commit each batch with the given label so that replayed batches are skipped.
    """

    def merge_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_label() != (label := f"batch{batch_id}"):
            merge_fn(batch_df, label)
        else:
            # The batch must still be evaluated for the stream's state store to advance.
            batch_df.write.format("noop").mode("append").save()

    return start_update_stream(table, stream, merge_once, trigger)


def start_append_stream(
    root: str, stream: DataFrame, trigger: Trigger
) -> StreamingQuery:
    """Append the stream's rows exactly once to the table read by `read_appended_rows`."""
    writer = (
        _create_stream_writer(stream, root, trigger)
        .format("parquet")
        .options(**PARQUET_OPTIONS)
    )
    return writer.start(f"{root}/rows")


def read_appended_rows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read the rows committed by `start_append_stream`."""
    return spark.read.schema(schema).parquet(f"{root}/rows")
