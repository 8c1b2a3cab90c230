"""Determine the first surrogate key for a batch's lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import union_all
from tillhouse.tables import (
    BATCH_LOG,
    CLEAN,
    ORDER_ITEMS,
    RETIRED_ITEMS,
    TIMED_ORDER_ITEMS,
    UNPLACED_ITEMS,
)
from tillhouse.warehouse import Warehouse

# Starting keys for recurring loads into an empty warehouse and for a one-off migration.
FIRST_KEY = 5000
MIGRATION_FIRST_KEY = 1000
_TABLES_WITH_SURROGATE_KEYS = (
    CLEAN,
    ORDER_ITEMS,
    TIMED_ORDER_ITEMS,
    UNPLACED_ITEMS,
    RETIRED_ITEMS,
)


def get_next_key(warehouse: Warehouse) -> int:
    """Return the next key above all keys reserved, stored, or pending in the clean table.

    The high-water mark usually comes from the batch log, or from the clean table after a migration.
    The other tables are then only searched for higher keys, which Parquet statistics rule out
    without reading any rows.
    """
    high_water_mark = max_stored_key = None
    tables = list(filter(warehouse.holds, _TABLES_WITH_SURROGATE_KEYS))
    if warehouse.holds(BATCH_LOG):
        high_water_mark = get_max_key(warehouse.read(BATCH_LOG), "last_key")
    if high_water_mark is None and CLEAN in tables:
        tables.remove(CLEAN)
        high_water_mark = get_max_key(warehouse.read(CLEAN), "transaction_id")
    if tables:
        lines = union_all(warehouse.read_all(*tables))
        candidates = (
            lines
            if high_water_mark is None
            else lines.where(F.col("transaction_id") > high_water_mark)
        )
        max_stored_key = get_max_key(candidates, "transaction_id")
    return max(
        (key + 1 for key in (high_water_mark, max_stored_key) if key is not None),
        default=FIRST_KEY,
    )


def get_max_key(df: DataFrame, column: str) -> int | None:
    """Return the highest key in ``column``, or None if there are no keys."""
    return df.agg(F.max(column)).first()[0]
