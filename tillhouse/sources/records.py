"""Shared record format for CSV files and workbooks: a header per file and rows of string fields."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import DECIMAL_PATTERN, parse_number
from tillhouse.runtime import observe, new_scratch_dir
from tillhouse.tables import FILE_COLUMNS, REQUIRED_COLUMNS

log = logging.getLogger(__name__)

# Strings that are treated as null in source files.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")
NO_HEADER = "no header"
_EXAMPLES_LOGGED = 10


@dataclass(frozen=True)
class ScanResult:
    """File metadata and parsed records from scanning a set of files.

    ``files`` has one row per file: ``source``, ``header`` and, if it can't be read, a ``problem``.
    ``records`` has one row per data record: ``source``, ``header``, ``row_no`` and ``fields``.
    """

    files: DataFrame
    records: DataFrame


def extract_invoice_lines(
    records: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Replace ``header`` and ``fields`` with the eight invoice columns, named in lower case.

    Columns are resolved against each file's own header. Missing columns, missing fields, null
    markers and unparseable numbers become null; all other strings are left unchanged.
    """
    raw_lines = records.withColumns(
        {
            name.lower(): F.expr(
                f"get(fields, int(array_position(header, '{name}')) - 1)"
            )
            for name in FILE_COLUMNS
        }
    )
    typed_columns = {}
    for name, dtype in FILE_COLUMNS.items():
        text = _null_if_marker(F.col(name.lower()), null_markers)
        typed_columns[name.lower()] = (
            text if dtype == "string" else parse_number(text, dtype)
        )
    return raw_lines.withColumns(typed_columns).drop("header", "fields")


def missing_columns(
    header: Column, required: Sequence[str] = REQUIRED_COLUMNS
) -> Column:
    """Return the required columns missing from ``header``, comma-separated (all if it is null)."""
    missing = (
        F.when(F.array_contains(header, name), None).otherwise(name)
        for name in required
    )
    return F.concat_ws(",", *missing)


def infer_column_types(
    scan: ScanResult, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Return the inferred type and non-null count of each column in each file.

    Integer columns with nulls are inferred as ``double``, matching common DataFrame libraries. This
    is why customer IDs end up as floats.
    """
    value = _null_if_marker(F.col("field"), null_markers)
    fields = scan.records.select(
        "source", "fields", F.posexplode("header").alias("index", "column_name")
    ).withColumn("field", F.get("fields", "index"))
    inferred_type = (
        F.when(F.every(F.isnotnull(parse_number(value, "bigint"))), "bigint")
        .when(F.every(F.isnull(value) | value.rlike(DECIMAL_PATTERN)), "double")
        .otherwise("string")
    )
    column_stats = fields.groupBy("source", "index").agg(
        inferred_type.alias("inferred_type"), F.count(value).alias("non_null")
    )
    columns = scan.files.select(
        "source", F.posexplode("header").alias("index", "column_name")
    )
    return columns.join(column_stats, ["source", "index"], "left").select(
        "source",
        (F.col("index") + 1).alias("position"),
        "column_name",
        F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
        F.zeroifnull("non_null").alias("non_null"),
    )


def report_skipped_files(files: DataFrame, output_dir: str | None = None) -> int:
    """Write the ``source`` and ``problem`` of each skipped file and return the number skipped.

    The report is written as Parquet to a new ``output_dir``, by default under the shared directory.
    Its path is logged if any files were skipped.
    """
    spark = files.sparkSession
    output_dir = output_dir or new_scratch_dir(spark)
    skipped, observation = observe(
        files.select("source", "problem").dropna(), count=F.count("*")
    )
    skipped.write.parquet(output_dir)
    if count := observation.get["count"]:
        examples = dict(
            spark.read.parquet(output_dir).orderBy("source").take(_EXAMPLES_LOGGED)
        )
        log.warning(
            "Skipped %d files, all listed in %s, among them %s",
            count,
            output_dir,
            examples,
        )
    return count


def _null_if_marker(text: Column, null_markers: Sequence[str]) -> Column:
    return F.when(~text.isin(*null_markers), text)
