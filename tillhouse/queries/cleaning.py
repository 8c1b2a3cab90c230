"""Queries that clean the staged batch."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.transform import audit_rejected, transform
from tillhouse.plans.cleaning import (
    convert_to_warehouse_types,
    preview_staged_lines,
    route_lines,
    nullify_invalid_numbers,
)
from tillhouse.queries import sql_fragments as sql
from tillhouse.queries.common import create_summary_df
from tillhouse.runtime import union_all
from tillhouse.sources.snapshot import Sandbox, Snapshot
from tillhouse.tables import CLEAN, RAW_COLUMNS, REJECTED, RETURNS, STAGED, UPLOADS


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staged batch, starting from the state of previous runs, and return job metrics."""
    snapshot = Snapshot(spark, data_dir)
    # Infer the schema: with the declared one, a column missing from staging would read as nulls.
    raw_staged = spark.read.parquet(snapshot.path(STAGED))
    return create_summary_df(
        spark,
        """status string, valid_transactions bigint, returns bigint, dropped bigint,
           total_processed bigint, rejected bigint, audit_rows bigint, max_clean_key bigint""",
        [astuple(transform(snapshot.sandbox(CLEAN, REJECTED), raw_staged))],
    )


_KEYED_LINES = f"""
    {sql.STAGED_LINES},
    keyed AS (
        SELECT (SELECT coalesce(max(transaction_id), 4999) FROM clean_lines)
                   + row_number() OVER (ORDER BY src_ord) AS transaction_id,
               CASE WHEN {sql.IS_SALE} THEN 'clean' WHEN quantity < 0 THEN 'returns' END
                   AS destination,
               {sql.INVOICE_COLUMNS}
        FROM typed WHERE customerid IS NOT NULL)"""

TRANSFORM_JOB_SQL = f"""
    WITH {_KEYED_LINES},
    outcome AS (
        SELECT CASE WHEN count(*) = 0 THEN 'no_data'
                    WHEN bool_or(customerid IS NOT NULL AND invoicedate IS NOT NULL
                                 AND {sql.parse_iso_timestamp("invoicedate")} IS NULL) THEN 'failed'
                    ELSE 'success' END AS status
        FROM staged),
    counts AS (
        SELECT count(*) FILTER (destination = 'clean') AS valid_transactions,
               count(*) FILTER (destination = 'returns') AS "returns",
               count(*) - count(destination) AS dropped,
               count(destination) AS total_processed,
               (SELECT count(*) FROM staged) - count(*) AS rejected,
               (SELECT count(*) FROM staged) - count(*) + (SELECT count(*) FROM rejected_lines)
                   AS audit_rows,
               max(transaction_id) FILTER (destination = 'clean') AS max_clean_key
        FROM keyed)
    SELECT * FROM outcome LEFT JOIN counts ON status = 'success'"""


def split_sales_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales and returns, with surrogate keys continuing from the last run."""
    warehouse = Snapshot(spark, data_dir).sandbox(STAGED, CLEAN)
    transform(warehouse, strict=False)
    return read_sales_and_returns(warehouse)


SPLIT_SALES_AND_RETURNS_SQL = f"""
    WITH {_KEYED_LINES} SELECT * FROM keyed WHERE destination IS NOT NULL"""


def read_sales_and_returns(warehouse: Sandbox) -> DataFrame:
    """Union the sales and returns cleaned in a sandbox, labelled by a ``destination`` column."""
    combined = union_all(
        warehouse.read_own(table).withColumn("destination", F.lit(name))
        for name, table in (("clean", CLEAN), ("returns", RETURNS))
    )
    return combined.select("transaction_id", "destination", *RAW_COLUMNS)


def append_rejected_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged lines with no customer ID to the audit table, and return the table."""
    warehouse = Snapshot(spark, data_dir).sandbox(STAGED, REJECTED)
    audit_rejected(warehouse, route_lines(warehouse.read(STAGED)))
    return nullify_invalid_numbers(warehouse.read(REJECTED)).select(*RAW_COLUMNS)


APPEND_REJECTED_AUDIT_SQL = f"""
    SELECT {sql.INVOICE_COLUMNS} FROM {sql.with_sanitised_numbers("rejected_lines")}
    UNION ALL
    SELECT {sql.INVOICE_COLUMNS} FROM {sql.with_sanitised_numbers("staged_lines")}
    WHERE customerid IS NULL"""


def convert_line_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast uploaded dates, customer IDs and prices to warehouse types, and report date formats."""
    return convert_to_warehouse_types(
        Snapshot(spark, data_dir).read(UPLOADS), "line_id"
    )


CONVERT_LINE_TYPES_SQL = f"""
    WITH parsed AS (
        SELECT *, invoicedate AS text, {sql.parse_iso_timestamp("invoicedate")} AS iso,
               {sql.parse_us_timestamp("invoicedate")} AS slashed
        FROM upload_lines)
    SELECT line_id, coalesce(iso, slashed) AS invoicedate,
           CASE WHEN iso IS NOT NULL THEN 'iso' WHEN slashed IS NOT NULL THEN 'slashed'
                WHEN text IS NULL THEN 'missing' ELSE 'unreadable' END AS date_form,
           trunc({sql.null_if_invalid("customerid")})::BIGINT AS customerid,
           {sql.price("unitprice")} AS unitprice
    FROM parsed"""


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five staged lines that will be assigned a surrogate key during cleaning."""
    return preview_staged_lines(Snapshot(spark, data_dir).read(STAGED))


STAGING_PREVIEW_SQL = f"""
    SELECT * FROM {sql.with_sanitised_numbers("staged_lines")}
    WHERE customerid IS NOT NULL ORDER BY src_ord LIMIT 5"""
