"""Read landing directories as file streams and start streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from recallgap.schemas import INPUT_TABLES
from recallgap.sources.dumps import dump_text
from recallgap.sources.store import Store

# Number of its own snapshots a running stream retains, since readers may still be using them.
RETAINED_VERSIONS = 10


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest, which could drop a backfill.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using an input table's schema."""
    reader = _create_stream_reader(spark, files_per_batch).schema(
        INPUT_TABLES[table_name]
    )
    return reader.parquet(landing_dir, recursiveFileLookup=True)


def read_dump_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of complaint dumps from a directory. Files must be added atomically."""
    return dump_text(_create_stream_reader(spark, files_per_batch), landing_dir)


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the store under `name`.

    The query runs every `trigger_interval`, such as '5 minutes'. Without an interval, it processes
    all available input and stops. A batch may be reprocessed after a failure.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.stream_progress(name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
