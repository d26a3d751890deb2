"""Shared streaming helpers for reading file sources, starting queries and deduplicating rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.schemas import INPUT_TABLES, to_ddl
from starmart.session import is_local_mode, setting_where_unset
from starmart.sources.files import FILES_OF_ANY_AGE
from starmart.sources.scratch import freeing_intermediates


def read_feed(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at `path` with a raw table's declared schema, up to `max_files` per trigger."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table])).options(
        **FILES_OF_ANY_AGE
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Use a glob pattern so that the path can be either a single file or a directory.
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir or '.'}/{{{name}}}")


def start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and an ID like ``stream_0000000007``.

    On restart, Spark replays the uncommitted micro-batch with the same ID, so `process_batch` must overwrite its
    earlier output for that ID. The query runs every `trigger_interval`, such as ``"1 minute"``; if omitted, it
    processes all available data and stops.
    """

    @freeing_intermediates()
    def handle_micro_batch(batch_df: DataFrame, batch_number: int) -> None:
        process_batch(batch_df, f"stream_{batch_number:010d}")

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.foreachBatch(handle_micro_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # The query copies the session config when it starts.
    spark = stream.sparkSession
    with setting_where_unset(spark, _state_store_settings(spark)):
        return writer.start()


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep state off-heap, as it grows with the data, with a partition per core in local mode."""
    prefix = "spark.sql.streaming.stateStore"
    settings = {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local_mode(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires ``update`` output mode.

    `dropDuplicates` would send every duplicate of a row to one task, whereas partial aggregation combines them before
    the shuffle. In a stream, the current timestamp is fixed per micro-batch, even on replay, so a row is new if and
    only if its first-seen and last-seen times are equal. State never expires, since duplicates may arrive at any time.
    """
    flagged_df = (
        stream.withColumn("_seen_at", F.unix_millis(F.current_timestamp()))
        .groupBy(*stream.columns)
        .agg(F.expr("min(_seen_at) = max(_seen_at) AS _is_new"))
    )
    return flagged_df.where("_is_new").drop("_is_new")
