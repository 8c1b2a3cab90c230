"""Clean staged lines into typed sales and returns with surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    nan_to_null,
    to_customer_id,
    to_price,
    valid_number_or_null,
)
from tillhouse.functions.dates import (
    ISO_DATE_PARSERS,
    DateParser,
    parse_iso_timestamp,
    parse_timestamp,
    parse_us_timestamp,
)
from tillhouse.functions.lines import destination, has_destination
from tillhouse.operators.constraints import require_columns
from tillhouse.operators.numbering import RowIndex
from tillhouse.tables import REQUIRED_COLUMNS

_DOUBLE_COLUMNS = ("unitprice", "customerid")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lower case."""
    return df.toDF(*(name.lower() for name in df.columns))


def nullify_invalid_numbers(lines: DataFrame) -> DataFrame:
    """Replace NaN or out-of-range prices and customer ids with null."""
    return lines.withColumns(
        {name: valid_number_or_null(name) for name in _DOUBLE_COLUMNS}
    )


def normalise_for_comparison(lines: DataFrame) -> DataFrame:
    """Nullify invalid numbers and normalise negative zeros, so equal lines are byte-identical."""
    return lines.withColumns(
        {name: valid_number_or_null(name) + 0.0 for name in _DOUBLE_COLUMNS}
    )


def route_lines(staged: DataFrame, *, limit_numbers: bool = True) -> DataFrame:
    """Add each line's ``destination``. Input column names are case-insensitive.

    Prices and customer ids of 1e14 or more become null. If ``limit_numbers`` is false, only NaN
    values and ids that overflow 64 bits become null.
    """
    lines = lowercase_columns(staged)
    require_columns(lines, (name.lower() for name in REQUIRED_COLUMNS))
    lenient_columns = {
        "unitprice": nan_to_null("unitprice"),
        "customerid": F.when(F.abs("customerid") < 2.0**63, F.col("customerid")),
    }
    lines = (
        nullify_invalid_numbers(lines)
        if limit_numbers
        else lines.withColumns(lenient_columns)
    )
    return lines.withColumn("destination", destination())


def with_source_file(lines: DataFrame) -> DataFrame:
    """Add an empty ``source_file`` if the column is missing, treating all lines as one file."""
    return (
        lines
        if "source_file" in lines.columns
        else lines.withColumn("source_file", F.lit(""))
    )


def cast_line_types(
    lines: DataFrame, date_parsers: Sequence[DateParser] = ISO_DATE_PARSERS
) -> DataFrame:
    """Parse dates and cast customer ids of routed lines, adding an ``unreadable_date`` flag."""
    parsed = lines.withColumn("_parsed", parse_timestamp("invoicedate", date_parsers))
    typed_columns = {
        "unreadable_date": F.isnotnull("invoicedate") & F.isnull("_parsed"),
        "invoicedate": F.col("_parsed"),
        "customerid": F.col("customerid").cast("bigint"),
    }
    return parsed.withColumns(typed_columns).drop("_parsed")


def index_lines(
    routed: DataFrame, partition_by: Sequence[str] = (), **conditions: Column
) -> RowIndex:
    """Index non-rejected lines in source order, collecting row counts in the same pass.

    The counts cover all lines (``staged``), each destination, and any additional ``conditions``.
    """
    destination_conditions = {
        name: has_destination(name) for name in ("rejected", "returns", "clean")
    }
    return RowIndex(
        routed,
        "src_ord",
        partition_by,
        sections=[name for name in routed.columns if name == "source_file"],
        only=F.isnotnull("customerid"),
        conditions={"staged": F.lit(True), **destination_conditions, **conditions},
    )


def assign_transaction_ids(
    routed: DataFrame, index: RowIndex, first_key: Column
) -> DataFrame:
    """Return non-rejected lines with consecutive ``transaction_id`` values in source order.

    Lines that are later dropped also consume a key, so keys don't depend on the price and quantity
    rules. If ``index`` is partitioned by batch, each batch starts from its own ``first_key``.
    """
    numbered = index.number(routed, "transaction_id")
    return numbered.withColumn("transaction_id", F.col("transaction_id") + first_key)


def extract_sales(
    staged: DataFrame, date_parsers: Sequence[DateParser] = ISO_DATE_PARSERS
) -> DataFrame:
    """Extract typed sales from staged lines without assigning keys."""
    return cast_line_types(
        route_lines(staged).where(has_destination("clean")), date_parsers
    )


def convert_to_warehouse_types(lines: DataFrame, key: str) -> DataFrame:
    """Cast dates, customer ids and prices to warehouse types and add the detected ``date_form``."""
    raw_date = F.col("invoicedate")
    parsed = lines.withColumns(
        {"iso": parse_iso_timestamp(raw_date), "slashed": parse_us_timestamp(raw_date)}
    )
    date_format = (
        F.when(F.isnull(raw_date), "missing")
        .when(F.isnotnull("iso"), "iso")
        .when(F.isnotnull("slashed"), "slashed")
        .otherwise("unreadable")
    )
    return parsed.select(
        key,
        F.coalesce("iso", "slashed").alias("invoicedate"),
        date_format.alias("date_form"),
        to_customer_id("customerid").alias("customerid"),
        to_price("unitprice").alias("unitprice"),
    )


def preview_staged_lines(staged: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` lines that have a valid customer id, in source order."""
    return (
        nullify_invalid_numbers(staged)
        .dropna(subset="customerid")
        .orderBy("src_ord")
        .limit(limit)
    )
