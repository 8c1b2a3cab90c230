"""Read deliveries as a file stream and run streaming queries with the available-now trigger."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tillhouse.runtime import override_conf
from tillhouse.tables import STAGED
from tillhouse.warehouse import Warehouse

FILES_PER_BATCH = 10_000
BatchHandler = Callable[[Warehouse, DataFrame, str], object]


def file_stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    """Return a reader capped at ``max_files`` per micro-batch, to limit reprocessing on restart."""
    # By default Spark ignores files that are a week older than the newest it has seen.
    return spark.readStream.options(maxFileAge="36500d", maxFilesPerTrigger=max_files)


def read_deliveries(
    spark: SparkSession, path: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream staged lines from the Parquet files that arrive under a directory or glob pattern.

    Each line is tagged with its ``source_file``, so ``src_ord`` may restart in every delivery.
    """
    lines_df = file_stream_reader(spark, max_files).schema(STAGED.schema).parquet(path)
    return lines_df.withColumn("source_file", F.col("_metadata.file_path"))


def process_micro_batches(
    warehouse: Warehouse, stream_df: DataFrame, handler: BatchHandler, name: str
) -> None:
    """Process all available data, calling ``handler`` with each micro-batch and its id.

    The checkpoint is stored in the warehouse under ``name``.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        handler(warehouse, batch_df, get_batch_id(batch_df, epoch_id))

    with limit_listing_parallelism(stream_df.sparkSession):
        run_available_now(
            stream_df.writeStream.foreachBatch(process_batch),
            f"{warehouse.root}/checkpoints/{name}",
        )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits micro-batch file listing to one task per core.

    Otherwise Spark starts a task per file, and each task result is far larger than the file status.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return override_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_cores
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that arrived since the last run with this ``checkpoint``, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_batch_id(batch_df: DataFrame, epoch_id: int) -> str:
    """Return a micro-batch id that is stable across replays and unique across streaming queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"stream-{query_id}-{epoch_id:010d}"
