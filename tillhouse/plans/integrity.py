"""Integrity checks that report violations of warehouse keys, value rules and column limits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import NUMBER_LIMIT, exceeds_32_bits, nan_to_null
from tillhouse.functions.dates import ISO_OR_US_DATE_PARSERS, is_unparseable_date
from tillhouse.functions.lines import destination, has_destination, has_overlong_text
from tillhouse.operators.constraints import (
    explode_violations,
    find_key_violations,
    find_foreign_key_violations,
    find_rule_violations,
)
from tillhouse.operators.merge import filter_to_batch_range
from tillhouse.runtime import union_all
from tillhouse.tables import (
    CUSTOMERS,
    NORMALISED,
    ORDER_ITEMS,
    ORDERS,
    PRICE_NOT_NEGATIVE,
    PRODUCTS,
    QUANTITY_NOT_NEGATIVE,
    QUANTITY_NOT_ZERO,
    TEXT_LIMITS,
    TIMED_ORDERS,
    Table,
)


def find_conflicting_keys(clean_lines: DataFrame) -> DataFrame:
    """Return the keys in a batch that are null or map to multiple distinct rows."""
    table_specs = {
        "customers": (CUSTOMERS.columns, CUSTOMERS.key),
        "products": (PRODUCTS.columns, PRODUCTS.key),
        "orders": (ORDERS.columns, ORDERS.key),
        "orders_by_timestamp": (ORDERS.columns, TIMED_ORDERS.key),
    }
    return union_all(
        find_key_violations(clean_lines.select(*columns).distinct(), key).select(
            F.lit(name).alias("table_name"),
            *_generic_key_columns(key),
            "problem",
            "row_count"
        )
        for name, (columns, key) in table_specs.items()
    )


def find_orphaned_keys(
    tables: Mapping[Table, DataFrame], clean_lines: DataFrame, returns: DataFrame
) -> DataFrame:
    """Find foreign keys in stored rows, returns and reloaded lines that have no parent row.

    In addition to the declared foreign keys, a return must reference an existing customer and
    product, and a previously loaded line must match its order's timestamp.
    """
    stored_items = filter_to_batch_range(
        tables[ORDER_ITEMS], clean_lines, "transaction_id"
    )
    reloaded_lines = clean_lines.join(stored_items, "transaction_id", "left_semi")
    relationships = [
        (foreign_key.name, tables[table], foreign_key.parent, foreign_key.parent.key)
        for table in NORMALISED
        for foreign_key in table.foreign_keys
    ] + [
        ("return_customer", returns, CUSTOMERS, CUSTOMERS.key),
        ("return_product", returns, PRODUCTS, PRODUCTS.key),
        ("line_order_time", reloaded_lines, ORDERS, TIMED_ORDERS.key),
    ]
    return union_all(
        find_foreign_key_violations(child, tables[parent], key).select(
            F.lit(rule).alias("rule"),
            *_generic_key_columns(key),
            F.col("row_count").alias("child_rows")
        )
        for rule, child, parent, key in relationships
    )


def find_value_rule_violations(staged: DataFrame) -> DataFrame:
    """Return one row per staged line and violated price or quantity rule."""
    rules = (PRICE_NOT_NEGATIVE, QUANTITY_NOT_NEGATIVE, QUANTITY_NOT_ZERO)
    return find_rule_violations(staged, rules).select(
        "src_ord", "rule", "invoiceno", "stockcode", F.col("bad_value").cast("double")
    )


def find_column_limit_violations(uploads: DataFrame) -> DataFrame:
    """Return one row per uploaded value that exceeds its column length or overflows 32 bits."""

    def build_details(column: str, problem: str, length: Column) -> dict[str, Column]:
        return {
            "column_name": F.lit(column),
            "problem": F.lit(problem),
            "char_count": length,
        }

    length_checks = [
        (F.length(column) > limit, build_details(column, "too_long", F.length(column)))
        for column, limit in TEXT_LIMITS.items()
    ]
    range_checks = [
        (
            exceeds_32_bits(column),
            build_details(column, "out_of_range", F.lit(None).cast("int")),
        )
        for column in ("quantity", "customerid")
    ]
    return explode_violations(uploads, length_checks + range_checks).select(
        "line_id", "column_name", "upload_id", "problem", "char_count"
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's ``status``, first failed check (``reason``) and line counts.

    Out-of-range numbers fail validation here, whereas cleaning replaces them with null.
    """
    lines = uploads.withColumns(
        {name: nan_to_null(name) for name in ("unitprice", "customerid")}
    )
    is_sale = has_destination("clean")
    is_out_of_range = (
        exceeds_32_bits("quantity")
        | exceeds_32_bits("customerid")
        | (F.col("unitprice") >= NUMBER_LIMIT)
    )
    checks = {
        "bad_date": ~has_destination("rejected")
        & is_unparseable_date("invoicedate", ISO_OR_US_DATE_PARSERS),
        "null_invoice": is_sale & F.isnull("invoiceno"),
        "too_long": is_sale & has_overlong_text(),
        "out_of_range": is_sale & is_out_of_range,
    }
    reason = F.coalesce(
        *(F.when(F.bool_or(failed), name) for name, failed in checks.items())
    )
    upload_summary = (
        lines.withColumn("destination", destination())
        .groupBy("upload_id")
        .agg(
            reason.alias("reason"),
            F.count("*").alias("line_count"),
            F.count_if(is_sale).alias("sales"),
        )
    )
    is_refused = F.isnotnull("reason")
    return upload_summary.select(
        "upload_id",
        F.when(is_refused, "refused")
        .when(F.col("sales") == 0, "no_op")
        .otherwise("success")
        .alias("status"),
        "reason",
        "line_count",
        F.when(is_refused, 0).otherwise(F.col("sales")).alias("items_loaded"),
    )


def _generic_key_columns(key: Sequence[str]) -> list[Column]:
    """Map a key column and optional timestamp to the common ``key_text``, ``key_time`` schema."""
    key_time = F.col(key[1]) if len(key) > 1 else F.lit(None).cast("timestamp_ntz")
    return [F.col(key[0]).cast("string").alias("key_text"), key_time.alias("key_time")]
