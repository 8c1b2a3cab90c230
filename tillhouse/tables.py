"""Warehouse table definitions: schemas, keys and constraints shared by storage and validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class CheckConstraint:
    """A SQL condition on one column. As in SQL, a row passes unless the condition is false."""

    name: str
    column: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key whose columns have the same names as the parent table's primary key."""

    name: str
    parent: Table


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. ``columns`` maps names to SQL types; a partition column comes last."""

    namespace: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    rules: tuple[CheckConstraint, ...] = ()
    partition_by: str | None = None
    bucket_by: tuple[str, int] | None = None
    compression: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def flat_name(self) -> str:
        """The name used for snapshot files and session views, which have no namespaces."""
        return f"oltp_{self.name}" if self.namespace == "oltp" else self.name

    @property
    def line_key(self) -> list[str]:
        """The columns that uniquely identify a row within a batch, in a table of invoice lines."""
        if "transaction_id" in self.columns:
            return ["transaction_id"]
        return [name for name in ("source_file", "src_ord") if name in self.columns]

    def admit(self, rows: DataFrame) -> DataFrame:
        """Validate and return external ``rows``, raising if a column would be silently dropped."""
        if unknown_columns := [
            name for name in rows.columns if name.lower() not in self.columns
        ]:
            raise ValueError(
                f"{self} has no place for these columns: {', '.join(unknown_columns)}"
            )
        return rows

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns from ``rows`` in schema order, cast to the declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )

    def __repr__(self) -> str:
        return f"{self.namespace}.{self.name}"


PRICE = "decimal(18,4)"
REVENUE = "decimal(29,4)"
MONEY = "decimal(37,2)"
# Codec for the tables that store a row for most invoice lines, and so dominate storage.
LINE_COMPRESSION = "zstd"

# The eight invoice columns as named in source file headers, with their raw types.
FILE_COLUMNS = {
    "InvoiceNo": "string",
    "StockCode": "string",
    "Description": "string",
    "Quantity": "int",
    "InvoiceDate": "string",
    "UnitPrice": "double",
    "CustomerID": "double",
    "Country": "string",
}
# Columns required to clean a line.
REQUIRED_COLUMNS = ("CustomerID", "InvoiceDate", "Quantity", "UnitPrice")
# Maximum string lengths, in characters, that the normalised tables accept.
TEXT_LIMITS = {"invoiceno": 50, "stockcode": 50, "country": 100}

RAW_COLUMNS = {name.lower(): data_type for name, data_type in FILE_COLUMNS.items()}
KEYED_COLUMNS = {
    "transaction_id": "bigint",
    **RAW_COLUMNS,
    "invoicedate": "timestamp_ntz",
    "customerid": "bigint",
}

PRICE_NOT_NEGATIVE = CheckConstraint(
    "price_not_negative", "unitprice", "unitprice >= 0"
)
# Spark orders NaN above every number, so this constraint also rejects NaN.
PRICE_FITS = CheckConstraint("price_fits", "unitprice", "unitprice < 1e14")
QUANTITY_NOT_NEGATIVE = CheckConstraint(
    "quantity_not_negative", "quantity", "quantity >= 0"
)
QUANTITY_NOT_ZERO = CheckConstraint("quantity_not_zero", "quantity", "quantity <> 0")


def _fits(column: str) -> CheckConstraint:
    return CheckConstraint(
        f"{column}_fits", column, f"length({column}) <= {TEXT_LIMITS[column]}"
    )


# Staging: a batch's intermediate tables, from source files to typed lines.

SOURCE_FILES = Table(
    "staging",
    "source_files",
    {
        "source": "string",
        "source_no": "bigint",
        "origin": "string",
        "column_count": "int",
        "problem": "string",
    },
)
STAGED = Table(
    "staging", "staged_lines", {"src_ord": "bigint", "load_date": "date", **RAW_COLUMNS}
)
UPLOADS = Table(
    "staging",
    "upload_lines",
    {"line_id": "bigint", "upload_id": "bigint", **RAW_COLUMNS, "quantity": "bigint"},
)
CLEAN = Table("staging", "clean_lines", KEYED_COLUMNS)
RETURNS = Table("staging", "return_lines", KEYED_COLUMNS)

# Audit: each batch's rejected, quarantined and archived rows, and the batch log.

# Lineage columns. The file is set only if positions can repeat across files, as in a stream.
_ORIGIN = {"source_file": "string", "src_ord": "bigint"}

REJECTED = Table(
    "audit",
    "rejected_lines",
    {**RAW_COLUMNS, **_ORIGIN, "batch_id": "string"},
    partition_by="batch_id",
    compression=LINE_COMPRESSION,
)
RETURN_ARCHIVE = Table(
    "audit",
    "return_archive",
    {**KEYED_COLUMNS, "batch_id": "string"},
    partition_by="batch_id",
)
QUARANTINE = Table(
    "audit",
    "quarantined_lines",
    {**KEYED_COLUMNS, "fault": "string", "batch_id": "string"},
    partition_by="batch_id",
)
ITEM_ORIGINS = Table(
    "audit",
    "item_origins",
    {"transaction_id": "bigint", **_ORIGIN, "batch_id": "string"},
    partition_by="batch_id",
)
LOADED_FILES = Table(
    "audit", "loaded_files", {**SOURCE_FILES.columns, "batch_id": "string"}
)
# Data needed to roll back a batch: all its sales, and the keys of the parent rows it introduced.
SALE_ARCHIVE = Table(
    "audit",
    "sale_archive",
    RETURN_ARCHIVE.columns,
    partition_by="batch_id",
    compression=LINE_COMPRESSION,
)
ADDED_KEYS = Table(
    "audit",
    "added_keys",
    {"table_name": "string", "row_key": "string", "batch_id": "string"},
    partition_by="batch_id",
)
REFUSED_ARCHIVE_LINES = Table(
    "audit",
    "refused_archive_lines",
    {**KEYED_COLUMNS, "src_ord": "bigint", "problem": "string"},
)
REFUSED_UPLOADS = Table(
    "audit",
    "refused_uploads",
    {**UPLOADS.columns, "reason": "string"},
    key=("upload_id", "line_id"),
)
BATCH_LOG = Table(
    "audit",
    "batch_log",
    {
        "batch_id": "string",
        "state": "string",
        "staged": "bigint",
        "rejected": "bigint",
        "returns": "bigint",
        "clean": "bigint",
        "first_key": "bigint",
        "last_key": "bigint",
        "quarantined": "bigint",
        "new_customers": "bigint",
        "new_products": "bigint",
        "new_orders": "bigint",
        "new_order_items": "bigint",
    },
    key=("batch_id", "state"),
)

# The normalised tables.

CUSTOMERS = Table(
    "oltp",
    "customers",
    {"customerid": "bigint", "country": "string"},
    key=("customerid",),
    rules=(_fits("country"),),
)
PRODUCTS = Table(
    "oltp",
    "products",
    {"stockcode": "string", "description": "string", "unitprice": PRICE},
    key=("stockcode",),
    rules=(_fits("stockcode"), PRICE_NOT_NEGATIVE, PRICE_FITS),
)
ORDERS = Table(
    "oltp",
    "orders",
    {"invoiceno": "string", "invoicedate": "timestamp_ntz", "customerid": "bigint"},
    key=("invoiceno",),
    foreign_keys=(ForeignKey("order_customer", CUSTOMERS),),
    rules=(_fits("invoiceno"),),
)
ORDER_ITEMS = Table(
    "oltp",
    "order_items",
    {
        "transaction_id": "bigint",
        "invoiceno": "string",
        "stockcode": "string",
        "quantity": "int",
    },
    key=("transaction_id",),
    foreign_keys=(
        ForeignKey("item_order", ORDERS),
        ForeignKey("item_product", PRODUCTS),
    ),
    rules=(_fits("invoiceno"), _fits("stockcode"), QUANTITY_NOT_NEGATIVE),
    compression=LINE_COMPRESSION,
)
NORMALISED = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

# Orders keyed by invoice and timestamp, and their items, partitioned by date range.

STORED_RANGES = Table(
    "oltp",
    "order_ranges",
    {"name": "string", "start": "timestamp_ntz", "end": "timestamp_ntz"},
)
TIMED_ORDERS = Table(
    "oltp",
    "timed_orders",
    {**ORDERS.columns, "range_name": "string"},
    key=("invoiceno", "invoicedate"),
    foreign_keys=ORDERS.foreign_keys,
    rules=ORDERS.rules,
    partition_by="range_name",
)
TIMED_ORDER_ITEMS = Table(
    "oltp",
    "timed_order_items",
    {
        "transaction_id": "bigint",
        "invoiceno": "string",
        "invoicedate": "timestamp_ntz",
        "stockcode": "string",
        "quantity": "int",
        "range_name": "string",
    },
    key=("transaction_id",),
    foreign_keys=(
        ForeignKey("item_order_time", TIMED_ORDERS),
        ForeignKey("item_product", PRODUCTS),
    ),
    rules=(_fits("invoiceno"), _fits("stockcode"), QUANTITY_NOT_ZERO),
    partition_by="range_name",
    compression=LINE_COMPRESSION,
)
# Rows with no range partition yet, and rows archived from the live tables with their partition.
UNPLACED_ORDERS = Table("oltp", "unplaced_orders", ORDERS.columns)
UNPLACED_ITEMS = Table(
    "oltp", "unplaced_items", {**ORDER_ITEMS.columns, "invoicedate": "timestamp_ntz"}
)
RETIRED_RANGES = Table("oltp", "retired_ranges", STORED_RANGES.columns)
RETIRED_ORDERS = Table(
    "oltp", "retired_orders", TIMED_ORDERS.columns, partition_by="range_name"
)
RETIRED_ITEMS = Table(
    "oltp", "retired_items", TIMED_ORDER_ITEMS.columns, partition_by="range_name"
)

# The star schema.

DIM_CUSTOMER = Table("olap", "dim_customer", CUSTOMERS.columns, key=CUSTOMERS.key)
DIM_PRODUCT = Table("olap", "dim_product", PRODUCTS.columns, key=PRODUCTS.key)
DIM_DATE = Table(
    "olap",
    "dim_date",
    {
        "date_id": "date",
        "year": "int",
        "month": "int",
        "quarter": "int",
        "day_of_week": "string",
    },
    key=("date_id",),
)
FACT_SALES = Table(
    "olap",
    "fact_sales",
    {
        "transaction_id": "bigint",
        "invoiceno": "string",
        "date_id": "date",
        "customerid": "bigint",
        "stockcode": "string",
        "quantity": "int",
        "revenue": REVENUE,
    },
    key=("transaction_id",),
    compression=LINE_COMPRESSION,
)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE)
# Orphaned items: their order or product is missing, so they have no fact row in ``fact_version``.
WAITING_ITEMS = Table(
    "olap", "waiting_items", {**UNPLACED_ITEMS.columns, "fact_version": "int"}
)

# Derived tables for reporting tools.

WIDE_SALES = Table(
    "olap",
    "wide_sales",
    {
        "transaction_id": "bigint",
        "invoiceno": "string",
        "date_id": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day_of_week": "string",
        **CUSTOMERS.columns,
        **PRODUCTS.columns,
        "quantity": "int",
        "revenue": REVENUE,
    },
)
REVENUE_ROLLUP = Table(
    "olap",
    "revenue_rollup",
    {
        "period": "string",
        "all_countries": "boolean",
        "country": "string",
        "revenue": MONEY,
        "order_count": "bigint",
        "customer_count": "bigint",
    },
)
PRODUCT_HISTORY = Table(
    "olap",
    "product_history",
    {
        "stockcode": "string",
        "version": "bigint",
        "description": "string",
        "unitprice": PRICE,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)
REACH_SKETCHES = Table(
    "olap",
    "reach_sketches",
    {
        "country": "string",
        "period": "string",
        "line_count": "bigint",
        "order_sketch": "binary",
        "customer_sketch": "binary",
    },
)
DAILY_REVENUE = Table(
    "olap",
    "daily_revenue",
    {
        "date_id": "date",
        "country": "string",
        "line_count": "bigint",
        "unpriced_lines": "bigint",
        "revenue": MONEY,
        "exact_revenue": "decimal(38,4)",
        "last_batch": "string",
    },
)
LATEST_PRODUCTS = Table(
    "olap",
    "latest_products",
    {
        "stockcode": "string",
        "src_ord": "bigint",
        "invoicedate": "timestamp_ntz",
        "description": "string",
        "unitprice": PRICE,
    },
)

# Copies of the normalised tables, each with a layout optimised for one access pattern.

ORDERS_BY_CUSTOMER = Table(
    "lookup",
    "orders_by_customer",
    {**ORDERS.columns, "month_start": "date"},
    partition_by="month_start",
)
ORDERS_BY_RANGE = Table(
    "lookup", "orders_by_range", TIMED_ORDERS.columns, partition_by="range_name"
)
ITEMS_BY_INVOICE = Table("lookup", "items_by_invoice", ORDER_ITEMS.columns)
PRODUCTS_BY_CODE = Table("lookup", "products_by_code", PRODUCTS.columns)
LAYOUT_RANGES = Table("lookup", "layout_ranges", STORED_RANGES.columns)
LAYOUT_SETTINGS = Table("lookup", "layout_settings", {"buckets": "int"})

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)
