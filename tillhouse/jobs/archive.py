"""Reload the range-partitioned orders and items from archived ledger files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import ALL_DATE_PARSERS, DateParser
from tillhouse.functions.lines import has_destination, has_overlong_text
from tillhouse.functions.ranges import ORDER_RANGES
from tillhouse.grain import Grain
from tillhouse.jobs.keys import get_next_key
from tillhouse.jobs.ranged_orders import reload_ranged_orders
from tillhouse.jobs.staging import source_position_columns, stage_files
from tillhouse.operators.constraints import raise_on_violations
from tillhouse.operators.skew import prepare_join_side
from tillhouse.plans.cleaning import (
    index_lines,
    assign_transaction_ids,
    route_lines,
    cast_line_types,
)
from tillhouse.runtime import materialise
from tillhouse.tables import (
    CUSTOMERS,
    PRODUCTS,
    REFUSED_ARCHIVE_LINES,
    SOURCE_FILES,
    STAGED,
)
from tillhouse.warehouse import Warehouse


def reload_archive(
    warehouse: Warehouse,
    folder: str,
    *,
    date_forms: Sequence[DateParser] = ALL_DATE_PARSERS,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the timestamp-grain orders and items with sales from the ledgers in ``folder``.

    The files go through staging, which records any that are unreadable. Customers and products are
    not modified, so a sale must reference existing ones. A sale with a ``problem`` is written to
    ``refused_archive_lines``, or fails a ``strict`` reload before the orders and items change.
    Returns every sale by ``source`` and ``row_no``, with its problem or else its ``range_name``.
    Rebuild the star schema and the lookup tables afterwards.
    """
    ranges = Grain.of(warehouse).ranges or ORDER_RANGES
    stage_files(warehouse, folder, required=())
    routed = route_lines(warehouse.read(STAGED))
    keyed = assign_transaction_ids(
        routed, index_lines(routed), F.lit(get_next_key(warehouse))
    )
    sales = Grain(ranges).placed(
        cast_line_types(keyed.where(has_destination("clean")), date_forms)
    )
    validated = materialise(
        _with_validation_errors(sales, *warehouse.read_all(CUSTOMERS, PRODUCTS))
    )

    invalid_sales = validated.where("problem IS NOT NULL")
    if strict:
        raise_on_violations(dict(invalid_sales.groupBy("problem").count().collect()))
    reload_ranged_orders(
        warehouse, validated.where("problem IS NULL"), ranges, waived=()
    )
    warehouse.replace(REFUSED_ARCHIVE_LINES, invalid_sales)

    source_names = prepare_join_side(
        warehouse.read(SOURCE_FILES).select("source_no", "source")
    )
    target_range = F.when(F.isnull("problem"), F.col("range_name")).alias("range_name")
    with_source = validated.withColumns(source_position_columns()).join(
        source_names, "source_no"
    )
    return with_source.select(
        "source", "row_no", "invoicedate", "problem", target_range
    )


def _with_validation_errors(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    validation_error = (
        F.when(F.isnull("invoiceno") | F.isnull("invoicedate"), "null_key")
        .when(has_overlong_text("invoiceno", "stockcode"), "too_long")
        .when(F.isnull("range_name"), "no_range")
        .when(F.isnull("has_customer"), "unknown_customer")
        .when(F.isnotnull("stockcode") & F.isnull("has_product"), "unknown_product")
    )
    return (
        sales.join(
            customers.selectExpr("customerid", "true AS has_customer"),
            "customerid",
            "left",
        )
        .join(
            products.selectExpr("stockcode", "true AS has_product"), "stockcode", "left"
        )
        .withColumn("problem", validation_error)
    )
