"""Persistent log of each batch's reserved key range, row counts and completion state.

A batch gets one entry before its first write and one after its last. Both hold the same counts, so
the log describes the whole batch regardless of retries.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.jobs.keys import get_next_key
from tillhouse.jobs.normalise import NewRows
from tillhouse.operators.numbering import RowIndex
from tillhouse.runtime import materialise_with_metrics, union_all
from tillhouse.tables import BATCH_LOG, NORMALISED
from tillhouse.warehouse import Warehouse

# Counts that are only known after a batch has been compared with the existing tables.
OUTCOME_COLUMNS = ("quarantined", *(f"new_{table.name}" for table in NORMALISED))


@dataclass(frozen=True)
class KeyReservation:
    """The submitted ``batches`` with their key ranges and logged state."""

    batches: DataFrame
    submitted_count: int
    pending_count: int
    resumed_count: int
    lowest_key: int | None

    @property
    def pending(self) -> DataFrame:
        """The unfinished batches: new ones, and resumed ones that have ``reserved`` keys."""
        return self.batches.where("NOT done")


def reserve_keys(warehouse: Warehouse, index: RowIndex) -> KeyReservation:
    """Allocate the next free key ranges to new batches in ID order; logged batches reuse theirs."""
    count_exprs = (
        F.sum(name).alias(name) for name in ("staged", "rejected", "returns", "clean")
    )
    batch_counts = index.words.groupBy("batch_id").agg(*count_exprs)
    key_count = F.col("staged") - F.col("rejected")
    logged_batches = (
        warehouse.read(BATCH_LOG)
        .groupBy("batch_id")
        .agg(
            F.max("first_key").alias("first_key"),
            F.max(key_count).alias("reserved"),
            F.bool_or(F.col("state") == "done").alias("done"),
        )
    )
    # This unpartitioned window only processes one row per batch, not per line.
    preceding_batches = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    key_offset = F.zeroifnull(
        F.sum(F.when(F.isnull("reserved"), key_count)).over(preceding_batches)
    )
    first_key = F.when(
        key_count > 0, F.coalesce("first_key", key_offset + get_next_key(warehouse))
    )
    batches, metrics = materialise_with_metrics(
        batch_counts.join(logged_batches, "batch_id", "left")
        .withColumns({"first_key": first_key, "done": F.expr("done IS TRUE")})
        .withColumn("last_key", F.col("first_key") + key_count - 1),
        submitted_count=F.count("*"),
        pending_count=F.expr("count_if(NOT done)"),
        resumed_count=F.expr("count_if(NOT done AND reserved IS NOT NULL)"),
        lowest_key=F.min("first_key"),
        altered=F.min(
            F.when(~F.col("done") & (F.col("reserved") != key_count), F.col("batch_id"))
        ),
    )
    if (altered_batch_id := metrics.pop("altered")) is not None:
        raise ValueError(
            f"Batch {altered_batch_id} was started with other lines, which must finish it"
        )
    return KeyReservation(batches, **metrics)


def log_started(
    warehouse: Warehouse, reservation: KeyReservation, outcomes: Mapping[str, NewRows]
) -> None:
    """Log new batches as started, with their key ranges and ``OUTCOME_COLUMNS`` row counts.

    Must be called before any line is written. Resumed batches keep their original entry.
    """
    if reservation.pending_count == reservation.resumed_count:
        return
    new_batches = reservation.pending.where("reserved IS NULL")
    if reservation.pending_count == 1:
        entries = new_batches.withColumns(
            {name: F.lit(rows.row_count) for name, rows in outcomes.items()}
        )
    else:
        entries = new_batches.join(
            _count_outcomes_per_batch(outcomes), "batch_id", "left"
        ).fillna(0, list(outcomes))
    _append_log_entries(warehouse, entries, "started")


def log_done(warehouse: Warehouse, reservation: KeyReservation) -> None:
    """Log the pending batches as done, once all their lines are written."""
    started = warehouse.read(BATCH_LOG).join(
        reservation.pending, "batch_id", "left_semi"
    )
    _append_log_entries(warehouse, started, "done")


def read_finished_batches(warehouse: Warehouse) -> DataFrame:
    """Return log entries for finished batches; ``status`` shows whether each added any items."""
    status = F.when(F.col("new_order_items") > 0, "success").otherwise("no_op")
    finished = warehouse.read(BATCH_LOG).where("state = 'done'")
    return finished.drop("state").withColumn("status", status)


def _count_outcomes_per_batch(outcomes: Mapping[str, NewRows]) -> DataFrame:
    indicator_dfs = (
        outcome.rows.selectExpr("batch_id", f"1 AS {name}")
        for name, outcome in outcomes.items()
    )
    count_exprs = (F.count(name).alias(name) for name in outcomes)
    return union_all(indicator_dfs).groupBy("batch_id").agg(*count_exprs)


def _append_log_entries(warehouse: Warehouse, batches: DataFrame, state: str) -> None:
    # Write a single file so the append is atomic: either every batch is logged or none is.
    warehouse.append(BATCH_LOG, batches.withColumn("state", F.lit(state)).coalesce(1))
