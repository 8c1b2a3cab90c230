"""Clean the staging table and split it into the clean, returns and rejected tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import ISO_DATE_PARSERS, DateParser, is_unparseable_date
from tillhouse.functions.lines import has_destination
from tillhouse.jobs.keys import get_next_key
from tillhouse.plans.cleaning import (
    index_lines,
    assign_transaction_ids,
    route_lines,
    cast_line_types,
    with_source_file,
)
from tillhouse.runtime import run_in_parallel
from tillhouse.tables import CLEAN, REJECTED, RETURNS, STAGED
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

UNLOGGED_BATCH = "unlogged"


@dataclass(frozen=True)
class TransformSummary:
    """Run status (``success``, ``no_data`` or ``failed``), with counts set only on success."""

    status: str
    valid_transactions: int | None = None
    returns: int | None = None
    dropped: int | None = None
    total_processed: int | None = None
    rejected: int | None = None
    audit_rows: int | None = None
    max_clean_key: int | None = None


def transform(
    warehouse: Warehouse,
    staged: DataFrame | None = None,
    *,
    first_key: int | None = None,
    replace_rejected: bool = False,
    strict: bool = True,
    date_forms: Sequence[DateParser] = ISO_DATE_PARSERS,
    limit_numbers: bool = True,
) -> TransformSummary:
    """Clean the staging table, or ``staged`` if given, as a single batch.

    Lines without a customer are written to the audit table unchanged. The rest are cast, assigned
    surrogate keys starting at ``first_key`` (default: the next unused key), and overwrite the clean
    and returns tables. An unparseable date on one of these lines fails a ``strict`` run and
    otherwise becomes null. Nothing is written unless the run succeeds. Every call assigns new keys;
    use ``jobs.batches`` for idempotent loads.

    The input is scanned three times: for indexing and counts, the audit, and sales and returns.
    """
    spark = warehouse.spark
    staged = warehouse.read(STAGED) if staged is None else staged
    routed = route_lines(staged, limit_numbers=limit_numbers)
    fails_date_check = (
        F.lit(strict)
        & ~has_destination("rejected")
        & is_unparseable_date("invoicedate", date_forms)
    )
    index, first_key = run_in_parallel(
        spark,
        lambda: index_lines(routed, unreadable_dates=fails_date_check),
        lambda: get_next_key(warehouse) if first_key is None else first_key,
    )
    counts = index.totals
    if not counts["staged"]:
        log.warning("Nothing is staged")
        return TransformSummary("no_data")
    if counts["unreadable_dates"]:
        log.error(
            "%d lines with a customer have an unreadable date",
            counts["unreadable_dates"],
        )
        return TransformSummary("failed")
    keyed_lines = cast_line_types(
        assign_transaction_ids(routed, index, F.lit(first_key)), date_forms
    )

    def write_audit_rows() -> int:
        if replace_rejected:
            return audit_rejected(warehouse, routed, replace=True)
        if counts["rejected"]:
            audit_rejected(warehouse, routed)
        return warehouse.read(REJECTED).count()

    audit_rows, max_key = run_in_parallel(
        spark, write_audit_rows, lambda: save_sales_and_returns(warehouse, keyed_lines)
    )
    processed_count = counts["clean"] + counts["returns"]
    summary = TransformSummary(
        status="success",
        valid_transactions=counts["clean"],
        returns=counts["returns"],
        dropped=counts["staged"] - counts["rejected"] - processed_count,
        total_processed=processed_count,
        rejected=counts["rejected"],
        audit_rows=audit_rows,
        max_clean_key=max_key,
    )
    log.info("%s", summary)
    return summary


def audit_rejected(
    warehouse: Warehouse, routed: DataFrame, *, replace: bool = False
) -> int:
    """Append rejected lines to the audit table (overwrite if ``replace``) and return their count."""
    rejected = with_source_file(routed.where(has_destination("rejected")))
    write = warehouse.replace if replace else warehouse.append
    return write(REJECTED, rejected.withColumn("batch_id", F.lit(UNLOGGED_BATCH)))


def save_sales_and_returns(
    warehouse: Warehouse, keyed_lines: DataFrame, written_sales: str | None = None
) -> int | None:
    """Overwrite the clean and returns tables in one pass.

    Returns the maximum sale key in ``keyed_lines``. ``written_sales`` is an optional directory of
    additional sales files to add to the clean table.
    """
    (clean_draft, returns_draft), metrics = warehouse.draft_together(
        keyed_lines,
        {CLEAN: has_destination("clean"), RETURNS: has_destination("returns")},
        max_key=F.max(F.when(has_destination("clean"), F.col("transaction_id"))),
    )
    if written_sales:
        warehouse.add_files(clean_draft, written_sales)
    warehouse.publish(clean_draft, returns_draft)
    return metrics["max_key"]
