"""Streaming jobs that write invoice lines to directories exactly once, even across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import folders
from tillhouse.functions.dates import parse_timestamp
from tillhouse.operators.skew import prepare_join_side
from tillhouse.plans.cleaning import normalise_for_comparison, route_lines
from tillhouse.runtime import (
    append_options,
    materialise,
    max_partition_bytes,
    concurrent_output_writers,
)
from tillhouse.streaming.deliveries import run_available_now, limit_listing_parallelism
from tillhouse.tables import RAW_COLUMNS

# The invoice month as yyyyMM and day as yyyyMMdd, or 0 if the date is missing or unparseable.
_MONTH, _DAY = "invoice_month", "invoice_day"
_HASH_COLUMN = "line_hash"
_DISTINCT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RAW_COLUMNS.items()
)
# Keep splits small: a task's hash table of distinct lines takes over ten times their Parquet size.
_DISTINCT_SPLIT_BYTES = 16 * 1024 * 1024


def route_to_folders(deliveries: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Write each line under ``<output>/destination=<name>``, and return all lines routed so far.

    Spark's file sink logs the files of each committed micro-batch, and readers see only those.
    """
    spark = deliveries.sparkSession
    routed_df = route_lines(deliveries)
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", output)
    )
    with limit_listing_parallelism(spark), concurrent_output_writers(spark):
        run_available_now(writer, checkpoint)
    return spark.read.schema(routed_df.schema).parquet(output)


def deduplicate_stream(
    deliveries: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Append the first occurrence of each line to ``output``, and return the full output.

    An invoice may be resent arbitrarily late, so deduplication state can never expire. A state
    store would duplicate the full history and shuffle all copies of a line to one task. Instead,
    lines are deduplicated against the output, which also makes micro-batch replays idempotent.
    """
    spark = deliveries.sparkSession
    folders.make_dirs(spark, output)
    writer = deliveries.writeStream.foreachBatch(
        lambda batch_df, _: append_new_lines(batch_df, output)
    )
    with limit_listing_parallelism(spark), max_partition_bytes(
        spark, _DISTINCT_SPLIT_BYTES
    ):
        run_available_now(writer, checkpoint)
    return _read_deduplicated_lines(spark, output).drop(_HASH_COLUMN, _DAY, _MONTH)


def append_new_lines(staged_df: DataFrame, output: str) -> None:
    """Deduplicate ``staged_df`` and append the lines that aren't already in ``output``.

    Duplicates share an invoice date, so the output is partitioned by month and sorted by day.
    """
    spark = staged_df.sparkSession
    invoice_ts = parse_timestamp("invoicedate")
    year_month = F.year(invoice_ts) * 100 + F.month(invoice_ts)
    lookup_columns = {
        _HASH_COLUMN: F.xxhash64(*RAW_COLUMNS),
        _DAY: F.zeroifnull(year_month * 100 + F.dayofmonth(invoice_ts)),
        _MONTH: F.zeroifnull(year_month),
    }
    lines_df = (
        normalise_for_comparison(staged_df)
        .select(*RAW_COLUMNS)
        .distinct()
        .withColumns(lookup_columns)
    )
    if any(name.startswith(_MONTH) for name in folders.list_dir(spark, output)):
        lines_df = materialise(lines_df)
        # Join on a struct to make the comparison null-safe.
        join_key = F.struct(*RAW_COLUMNS)
        candidates_df = find_duplicate_candidates(
            _read_deduplicated_lines(spark, output), lines_df
        ).select(join_key.alias("seen"))
        lines_df = lines_df.join(candidates_df, join_key == F.col("seen"), "left_anti")
    sorted_df = lines_df.hint("rebalance", _MONTH, _DAY).sortWithinPartitions(
        _MONTH, _DAY
    )
    sorted_df.write.options(**append_options()).parquet(
        output, mode="append", partitionBy=_MONTH
    )


def find_duplicate_candidates(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the rows of ``existing_df`` that match a row of ``incoming_df`` on day and hash.

    The scan is pruned to the incoming days, and only hashes are shuffled to find matches. The
    number of distinct calendar days is small enough to collect to the driver.
    """
    months, days = incoming_df.agg(F.collect_set(_MONTH), F.collect_set(_DAY)).first()
    pruned_df = existing_df.where(F.col(_MONTH).isin(months) & F.col(_DAY).isin(days))
    matched_hashes_df = incoming_df.select(_HASH_COLUMN).join(
        pruned_df.select(_HASH_COLUMN), _HASH_COLUMN, "left_semi"
    )
    return pruned_df.join(
        prepare_join_side(matched_hashes_df), _HASH_COLUMN, "left_semi"
    )


def _read_deduplicated_lines(spark: SparkSession, output: str) -> DataFrame:
    lookup_schema = f"{_HASH_COLUMN} bigint, {_DAY} int, {_MONTH} int"
    return spark.read.schema(f"{_DISTINCT_SCHEMA}, {lookup_schema}").parquet(output)
