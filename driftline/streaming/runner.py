"""Run a streaming query that processes landed files in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from driftline.schemas import SCHEMAS
from driftline.sources.store import Store, require_tables


def run_stream(
    store: Store,
    stream_name: str,
    data_dir: str,
    table_name: str,
    batch_handler: Callable[[DataFrame], object],
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
) -> None:
    """Run the stream ``stream_name``, passing each micro-batch of ``table_name`` to ``batch_handler``.

    Blocks until all available files are processed or, if ``trigger_interval`` is set, until the query is stopped.
    If ``data_dir`` is a store, the stream reads the table's commit markers, so it never sees uncommitted data, and
    ``files_per_batch`` counts commits. Raises ``MissingTableError`` if the table does not exist.
    """
    spark = store.spark
    require_tables(spark, data_dir, [table_name])
    source = Store(spark, data_dir).table(table_name)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_store_table := source.exists():
        stream_df = (
            reader.schema("value string")
            .text(f"{source.path}/commits")
            .select("_metadata.file_name")
        )
    else:
        # Use a glob so the path can match either a single file or a directory.
        stream_df = reader.schema(SCHEMAS[table_name]).parquet(
            f"{data_dir}/{{{table_name}}}.parquet"
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_handler(
            source.read_marked(marker for (marker,) in batch_df.collect())
            if is_store_table
            else batch_df
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", store.progress_folder(stream_name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
