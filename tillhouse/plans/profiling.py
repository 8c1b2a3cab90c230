"""Column profiling, row counts, reconciliation and duplicate detection for tables and batches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import nan_to_null
from tillhouse.functions.dates import parse_timestamp
from tillhouse.functions.lines import has_destination
from tillhouse.operators.bloom import bloom_filter_by_hash
from tillhouse.operators.skew import prepare_join_side
from tillhouse.plans.cleaning import normalise_for_comparison, route_lines
from tillhouse.runtime import materialise, union_all
from tillhouse.tables import RAW_COLUMNS

_DIGEST_LANES = 4
_HEX_DIGITS_PER_LANE = 15


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-null and missing counts in one scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(nan_to_null(name) if dtype in ("float", "double") else name).alias(
                "non_null"
            ),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    per_column = df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
    return per_column.withColumn("missing", F.col("row_count") - F.col("non_null"))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and its maximum ``transaction_id``, if it has that column."""

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        max_id = (
            F.max("transaction_id") if "transaction_id" in df.columns else F.lit(None)
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            max_id.cast("bigint").alias("max_transaction_id"),
        )

    return union_all(summarise_table(name, df) for name, df in tables.items())


def destination_counts(destinations: Sequence[str]) -> list[Column]:
    """Build aggregates that count routed lines in total (``staged``) and per destination."""
    per_destination = (
        F.count_if(has_destination(name)).alias(name) for name in destinations
    )
    return [F.count("*").alias("staged"), *per_destination]


def reconcile_deliveries(staged: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Count lines per destination and late-arriving lines for each load date."""
    delay_days = F.datediff("load_date", parse_timestamp("invoicedate").cast("date"))
    return (
        route_lines(staged)
        .groupBy("load_date")
        .agg(
            *destination_counts(["rejected", "clean", "returns", "dropped"]),
            F.count(F.when(delay_days >= late_after_days, True)).alias("late"),
        )
    )


def repeated_lines(staged: DataFrame) -> DataFrame:
    """Return one row per group of duplicate lines, matching on all eight invoice columns.

    ``load_days`` above 1 means the line was resent; 1 means it was entered more than once. Most
    lines are unique, so hashes are counted first, and a Bloom filter of the duplicate hashes limits
    the full shuffle and comparison to candidate duplicates.
    """
    lines = normalise_for_comparison(staged).withColumn(
        "hash", F.xxhash64(*RAW_COLUMNS)
    )
    duplicate_hashes = materialise(
        lines.groupBy("hash").count().where("count > 1").drop("count")
    )
    return (
        bloom_filter_by_hash(lines, duplicate_hashes, "hash")
        .groupBy(*RAW_COLUMNS)
        .agg(
            F.min("src_ord").alias("first_src_ord"),
            F.max("src_ord").alias("last_src_ord"),
            F.count("*").alias("copies"),
            F.count_distinct("load_date").alias("load_days"),
        )
        .where("copies > 1")
        .select(
            "first_src_ord",
            "last_src_ord",
            "invoiceno",
            "stockcode",
            "copies",
            "load_days",
        )
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that contain the same multiset of lines as an upload with a lower id.

    Each upload is fingerprinted by summing 240 bits of its lines' SHA-256 digests. The sums are
    order-independent and aggregated map-side, so no upload has to fit in a single task.
    """
    digest = F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256)
    lanes = [
        F.conv(
            F.substring(
                "digest", 1 + lane * _HEX_DIGITS_PER_LANE, _HEX_DIGITS_PER_LANE
            ),
            16,
            10,
        )
        for lane in range(_DIGEST_LANES)
    ]
    fingerprint = F.concat_ws(
        " ", *(F.sum(lane.cast("decimal(20,0)")) for lane in lanes)
    )
    upload_fingerprints = materialise(
        normalise_for_comparison(uploads)
        .select("upload_id", digest.alias("digest"))
        .groupBy("upload_id")
        .agg(F.count("*").alias("line_count"), fingerprint.alias("content"))
    )
    originals = prepare_join_side(
        upload_fingerprints.groupBy("content", "line_count")
        .agg(
            F.min("upload_id").alias("original_upload_id"), F.count("*").alias("copies")
        )
        .where("copies > 1")
    )
    return (
        upload_fingerprints.join(originals, ["content", "line_count"])
        .where("upload_id <> original_upload_id")
        .select("upload_id", "original_upload_id", "line_count")
    )
