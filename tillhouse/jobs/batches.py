"""Idempotent batch loads of raw lines, safe to restart and to replay.

Before anything else is written, a batch reserves its range of line keys in the batch log. Keys
follow source order, so every attempt assigns each line the same key, and every write appends only
the missing rows. A batch that is logged as done is skipped.

Multiple batches, such as a year of daily deliveries, are loaded in a single pass, with the same
result as loading them sequentially in batch ID order.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import folders
from tillhouse.functions.amounts import valid_number_or_null
from tillhouse.functions.dates import ISO_DATE_PARSERS, DateParser
from tillhouse.functions.lines import has_destination, load_failure_reason
from tillhouse.grain import Grain
from tillhouse.jobs.batch_log import (
    OUTCOME_COLUMNS,
    KeyReservation,
    read_finished_batches,
    log_done,
    log_started,
    reserve_keys,
)
from tillhouse.jobs.layouts import extend_lookups
from tillhouse.jobs.normalise import (
    MONOTONIC_KEYS,
    KeyStats,
    NewRows,
    append_new_rows,
    prepare_validated_rows,
)
from tillhouse.jobs.star import extend_star
from tillhouse.jobs.transform import save_sales_and_returns
from tillhouse.jobs.withdrawal import record_added_keys
from tillhouse.operators.constraints import raise_on_violations
from tillhouse.operators.merge import find_new_rows, filter_to_batch_range
from tillhouse.operators.skew import prepare_join_side
from tillhouse.plans.cleaning import (
    index_lines,
    assign_transaction_ids,
    route_lines,
    cast_line_types,
    with_source_file,
)
from tillhouse.runtime import run_in_parallel, scratch_table, get_shuffle_partitions
from tillhouse.tables import (
    BATCH_LOG,
    CLEAN,
    ITEM_ORIGINS,
    QUARANTINE,
    REJECTED,
    RETURN_ARCHIVE,
    SALE_ARCHIVE,
    Table,
)
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

_LINES_PER_AUDIT_TASK = 2_000_000


@dataclass(frozen=True)
class LoadOptions:
    """Options for a batch load.

    ``strict`` fails the whole load on an unparseable date or an invalid sale; otherwise such dates
    become null and such sales are quarantined. ``keep_clean`` also overwrites the clean and returns
    tables, and ``keep_origins`` records each item's lineage to its staged line. ``extend_star``
    updates the star schema as part of the load. ``reversible`` retains the data needed to roll back
    this batch or an earlier one. ``batch_order`` names the integer column that determines which
    batch sold a product first. For ``limit_numbers``, see ``route_lines``; a price that is too
    large for the product table is stored there as null.
    """

    strict: bool = False
    date_forms: Sequence[DateParser] = ISO_DATE_PARSERS
    keep_clean: bool = False
    keep_origins: bool = False
    extend_star: bool = False
    reversible: bool = False
    limit_numbers: bool = True
    batch_order: str = "first_key"


LENIENT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class BatchSummary:
    """The result of a batch load. ``status`` is ``success``, ``no_op`` or ``no_data``."""

    batch_id: str
    status: str
    staged: int = 0
    rejected: int = 0
    returns: int = 0
    clean: int = 0
    first_key: int | None = None
    last_key: int | None = None
    quarantined: int = 0
    new_customers: int = 0
    new_products: int = 0
    new_orders: int = 0
    new_order_items: int = 0


def load_batch(
    warehouse: Warehouse,
    staged: DataFrame,
    batch_id: str,
    options: LoadOptions = LENIENT_OPTIONS,
) -> BatchSummary:
    """Load staged lines as the batch ``batch_id``. A replay is a no-op and doesn't read them."""
    if not batch_id:
        raise ValueError("A batch needs an id")
    if logged_summary := _read_logged_summary(warehouse, batch_id):
        summary = replace(
            logged_summary, status="no_op", **dict.fromkeys(OUTCOME_COLUMNS, 0)
        )
    else:
        _load_pending(
            warehouse, staged.withColumn("batch_id", F.lit(batch_id)), options
        )
        summary = _read_logged_summary(warehouse, batch_id) or BatchSummary(
            batch_id, "no_data"
        )
    log.info("%s", summary)
    return summary


def load_deliveries(
    warehouse: Warehouse, staged: DataFrame, options: LoadOptions = LENIENT_OPTIONS
) -> DataFrame:
    """Load one batch per ``load_date``, using the date as its ID, and return their log entries."""
    batch_id = F.coalesce(
        F.col("load_date").cast("string"), F.raise_error("A line has no load_date")
    )
    submitted = _load_pending(
        warehouse, staged.withColumn("batch_id", batch_id), options
    )
    return read_finished_batches(warehouse).join(submitted, "batch_id", "left_semi")


def _read_logged_summary(warehouse: Warehouse, batch_id: str) -> BatchSummary | None:
    if not warehouse.holds(BATCH_LOG):
        return None
    entry = (
        read_finished_batches(warehouse).where(F.col("batch_id") == batch_id).first()
    )
    return entry and BatchSummary(**entry.asDict())


def _load_pending(
    warehouse: Warehouse, staged: DataFrame, options: LoadOptions
) -> DataFrame:
    """Load the pending batches in ``staged`` and return all submitted batches."""
    routed = route_lines(staged, limit_numbers=options.limit_numbers)
    index = index_lines(routed, ["batch_id"])
    reservation = reserve_keys(warehouse, index)
    if not reservation.pending_count:
        return reservation.batches

    grain = Grain.of(warehouse)
    lines = _filter_pending_lines(routed, reservation)
    typed = cast_line_types(
        assign_transaction_ids(lines, index, F.col("first_key")), options.date_forms
    )
    validated = grain.placed(typed).withColumn(
        "fault", F.when(has_destination("clean"), grain.fault())
    )
    archive_directly = options.reversible and _can_archive_directly(
        validated, reservation, options
    )
    with _materialise_working_copy(
        warehouse, validated, archive_directly, options.keep_clean
    ) as (working_copy, metrics):
        if options.strict:
            raise_on_violations(
                {name: metrics[name] for name in ("unreadable_dates", "faulty_sales")}
            )
        quarantined = NewRows(
            working_copy.where("pile = 'quarantined'"), metrics["faulty_sales"]
        )
        sales = working_copy.where("pile IN ('clean', 'quarantined') AND is_sale")
        sales = sales.withColumn("unitprice", valid_number_or_null("unitprice"))
        key_stats = _build_sales_key_stats(sales, metrics)
        new_rows_by_table = prepare_validated_rows(
            warehouse, sales, grain.tables, ["batch_id"], options.batch_order, key_stats
        )
        log_started(
            warehouse,
            reservation,
            dict(zip(OUTCOME_COLUMNS, [quarantined, *new_rows_by_table.values()])),
        )

        audit_outputs = {
            REJECTED: lines.where(has_destination("rejected")),
            RETURN_ARCHIVE: working_copy.where("pile = 'returns'"),
        }
        if quarantined.row_count:
            audit_outputs[QUARANTINE] = quarantined.rows
        if options.reversible and not archive_directly:
            audit_outputs[SALE_ARCHIVE] = sales
        _write_load_outputs(
            warehouse, reservation, options, sales, new_rows_by_table, audit_outputs
        )
        if options.extend_star:
            extend_star(warehouse, key_stats.bounds)
    log_done(warehouse, reservation)
    return reservation.batches


@contextmanager
def _materialise_working_copy(
    warehouse: Warehouse, judged: DataFrame, hand_over: bool, keep_clean: bool
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Materialise the validated lines in ``judged`` once and yield them with observed metrics.

    The copy is partitioned by ``pile``, so the few returns and quarantined sales can be read
    without a full scan. With ``hand_over``, it uses the archive's layout instead, and its sales are
    archived if the block succeeds. With ``keep_clean``, the copy then overwrites the clean and
    returns tables.
    """
    derived_columns = {
        # A sale that only lacks a usable order date still supplies its customer and product.
        "is_sale": has_destination("clean") & F.isnull(load_failure_reason()),
        "pile": F.expr("if(fault IS NULL, destination, 'quarantined')"),
    }
    lines = judged.drop("load_date").withColumns(derived_columns)
    metric_exprs = {
        "unreadable_dates": F.count_if("unreadable_date"),
        "faulty_sales": F.count("fault"),
        "item_count": F.count_if(F.col("pile") == "clean"),
    }
    for name in MONOTONIC_KEYS:
        key = F.when(F.col("is_sale"), F.col(name))
        metric_exprs |= {f"least_{name}": F.min(key), f"greatest_{name}": F.max(key)}

    with ExitStack() as stack:
        temp_dir = None
        if hand_over:
            copy_context = warehouse.append_afterwards(
                SALE_ARCHIVE, F.col("is_sale"), lines, **metric_exprs
            )
        else:
            if keep_clean and CLEAN.columns.items() <= set(lines.dtypes):
                # Write inside the warehouse so a rename can move the clean partition to its table.
                temp_dir = stack.enter_context(
                    folders.temporary_dir(warehouse.spark, warehouse.root)
                )
            copy_context = scratch_table(
                lines, by="pile", folder=temp_dir, **metric_exprs
            )
        working_copy, metrics = stack.enter_context(copy_context)
        yield working_copy, metrics
        if temp_dir:
            non_clean_lines = working_copy.where("pile <> 'clean'")
            save_sales_and_returns(
                warehouse, non_clean_lines, written_sales=f"{temp_dir}/pile=clean"
            )
        elif keep_clean:
            save_sales_and_returns(warehouse, working_copy)


def _build_sales_key_stats(sales: DataFrame, metrics: Mapping[str, Any]) -> KeyStats:
    """Build key statistics for ``sales`` from the ``metrics`` of the working copy's write."""
    bounds = sales.sparkSession.range(2, numPartitions=1)
    for name in MONOTONIC_KEYS:
        min_max = F.lit([metrics[f"least_{name}"], metrics[f"greatest_{name}"]])
        bounds = bounds.withColumn(
            name, min_max[F.col("id")].cast(sales.schema[name].dataType)
        )
    return KeyStats(metrics["item_count"], bounds)


def _can_archive_directly(
    lines: DataFrame, reservation: KeyReservation, options: LoadOptions
) -> bool:
    """Return whether the sales in the working copy of ``lines`` can be archived without a rewrite.

    A resumed batch may be partially archived, multiple batches need repartitioning into fewer
    files, and unbounded prices or mismatched types need converting.
    """
    is_single_new_batch = (
        reservation.pending_count == 1 and not reservation.resumed_count
    )
    schema_matches = SALE_ARCHIVE.columns.items() <= set(lines.dtypes)
    return is_single_new_batch and options.limit_numbers and schema_matches


def _write_load_outputs(
    warehouse: Warehouse,
    reservation: KeyReservation,
    options: LoadOptions,
    sales: DataFrame,
    new_rows_by_table: Mapping[Table, NewRows],
    audit_outputs: dict[Table, DataFrame],
) -> None:
    """Write the validated new rows and the audit outputs, then update the lookup tables."""
    if options.keep_origins:
        audit_outputs[ITEM_ORIGINS] = sales.where("fault IS NULL")
    if options.reversible:
        record_added_keys(
            warehouse,
            {table: new_rows.rows for table, new_rows in new_rows_by_table.items()},
        )
    audit_writes = [
        partial(_append_lines_idempotently, warehouse, reservation, *entry)
        for entry in audit_outputs.items()
    ]
    run_in_parallel(
        warehouse.spark,
        partial(append_new_rows, warehouse, new_rows_by_table),
        *audit_writes,
    )
    extend_lookups(warehouse, sales)


def _filter_pending_lines(routed: DataFrame, reservation: KeyReservation) -> DataFrame:
    """Return the lines of pending batches, each with its batch's ``first_key``."""
    if reservation.submitted_count == 1:
        return routed.withColumn(
            "first_key", F.lit(reservation.lowest_key).cast("bigint")
        )
    audit_tasks = F.ceil(F.col("staged") / _LINES_PER_AUDIT_TASK).alias("audit_tasks")
    batches = reservation.pending.select("batch_id", "first_key", audit_tasks)
    return routed.join(prepare_join_side(batches), "batch_id")


def _append_lines_idempotently(
    warehouse: Warehouse, reservation: KeyReservation, table: Table, lines: DataFrame
) -> None:
    """Append lines under their batch ID, skipping any written by an interrupted attempt."""
    lines = with_source_file(lines)
    if reservation.resumed_count:
        existing = filter_to_batch_range(
            warehouse.read(table), reservation.pending, "batch_id"
        )
        key_columns = ["batch_id", *table.line_key]
        # An interrupted write nearly always leaves all of the lines or none, so check those cases
        # first to avoid shuffling full rows.
        if not existing.isEmpty():
            if not find_new_rows(
                lines.select(*key_columns), existing, key_columns
            ).count():
                return
            lines = find_new_rows(lines, existing, key_columns)
    if reservation.pending_count > 1:
        # Salting writes a small batch to a single file and spreads a large one over many tasks.
        salt = F.pmod(F.xxhash64(*table.line_key), "audit_tasks")
        lines = lines.repartition(
            get_shuffle_partitions(warehouse.spark), "batch_id", salt
        )
    warehouse.append(table, lines)
