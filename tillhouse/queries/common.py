"""Shared helpers for the query modules."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plans.star import build_order_facts, build_product_facts
from tillhouse.tables import ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.warehouse import TableStore

FACT_SOURCES = (ORDER_ITEMS, ORDERS, PRODUCTS)


def read_order_facts(store: TableStore) -> DataFrame:
    """Return the total revenue of each stored order that has facts."""
    return build_order_facts(*store.read_all(*FACT_SOURCES))


def read_product_facts(store: TableStore) -> DataFrame:
    """Return the total units and revenue of each stored product that has facts."""
    return build_product_facts(*store.read_all(*FACT_SOURCES))


def split_by_load_date(
    staged: DataFrame, cutoff_dates: Sequence[date]
) -> list[DataFrame]:
    """Split staged lines by ``load_date``, starting a new batch at each of ``cutoff_dates``."""
    bounds = [
        F.lit(True),
        *(F.col("load_date") >= cutoff for cutoff in cutoff_dates),
        F.lit(False),
    ]
    return [staged.where(start & ~next_start) for start, next_start in pairwise(bounds)]


def with_source_id(df: DataFrame) -> DataFrame:
    """Replace ``source``, a snapshot file's name, with the numeric ``source_id`` it encodes."""
    return df.selectExpr("bigint(source) AS source_id", "*").drop("source")


def create_summary_df(
    spark: SparkSession, ddl: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from a job's summary rows and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
