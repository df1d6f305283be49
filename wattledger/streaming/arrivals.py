"""Helpers for streaming incoming Parquet files and writing streams to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattledger.sources.deliveries import PAGE_COLUMNS
from wattledger.sources.feeds import PRICE_CHANGES, TRACKER, Feed
from wattledger.warehouse.store import Warehouse
from wattledger.warehouse.table import Table

# Number of micro-batch appends a partition can accumulate before it is compacted.
APPENDS_PER_COMPACTION = 256


def _feed_schema_ddl(feed: Feed) -> str:
    return ", ".join(
        ["line_id bigint", "as_of_date date", *(f"{c} string" for c in feed.columns)]
    )


STREAM_COLUMNS = {
    TRACKER.name: _feed_schema_ddl(TRACKER),
    PRICE_CHANGES.name: _feed_schema_ddl(PRICE_CHANGES),
    "detail_pages": PAGE_COLUMNS,
}


def read_file_stream(
    spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under `path`, using the named input's fixed schema."""
    reader = spark.readStream.schema(STREAM_COLUMNS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `process_batch`.

    The query triggers every `interval`. Without one, it processes all available data and stops.
    Checkpoints are stored in the warehouse, so a stream with the same name resumes where it
    stopped. An interrupted micro-batch is replayed, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .foreachBatch(lambda batch, _: process_batch(batch))
        .trigger(**trigger)
        .start()
    )


def append_changes(table: Table, changes: DataFrame) -> None:
    """Append a micro-batch's changed rows, and periodically compact the table."""
    table.append(changes)
    table.compact(APPENDS_PER_COMPACTION)
