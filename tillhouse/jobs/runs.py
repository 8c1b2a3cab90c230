"""End-to-end pipelines, each a single Spark application that a scheduler can launch and retry."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    ISO_DATE_PARSERS,
    ISO_OR_US_DATE_PARSERS,
    DateParser,
)
from tillhouse.functions.lines import load_failure_reason
from tillhouse.functions.ranges import ORDER_RANGES, DateRange
from tillhouse.grain import Grain, save_ranges
from tillhouse.jobs.batches import (
    LENIENT_OPTIONS,
    BatchSummary,
    LoadOptions,
    load_batch,
)
from tillhouse.jobs.keys import MIGRATION_FIRST_KEY
from tillhouse.jobs.normalise import append_new_rows, prepare_validated_rows
from tillhouse.jobs.ranged_orders import reload_ranged_orders
from tillhouse.jobs.staging import StagingSummary, stage_files
from tillhouse.jobs.star import StarSummary, rebuild_and_report, report_on_star
from tillhouse.jobs.transform import UNLOGGED_BATCH, TransformSummary, transform
from tillhouse.operators.constraints import raise_on_violations
from tillhouse.runtime import run_in_parallel
from tillhouse.tables import (
    BATCH_LOG,
    CLEAN,
    CUSTOMERS,
    ORDER_ITEMS,
    PRODUCTS,
    QUARANTINE,
    STAGED,
)
from tillhouse.warehouse import Warehouse

# Source files use ISO or US date formats, and any number that can be parsed is accepted.
FILE_LOAD_OPTIONS = LoadOptions(date_forms=ISO_OR_US_DATE_PARSERS, limit_numbers=False)


@dataclass(frozen=True)
class RunSummary:
    """Summaries of the pipeline stages that ran."""

    staging: StagingSummary | None = None
    cleaning: TransformSummary | None = None
    load: BatchSummary | None = None
    star: StarSummary | None = None

    @property
    def status(self) -> str:
        """The batch status: ``success``, ``no_op``, ``no_data`` or ``failed``."""
        return (self.load or self.cleaning).status


def run_from_files(
    warehouse: Warehouse,
    landing_dir: str,
    batch_id: str,
    options: LoadOptions = FILE_LOAD_OPTIONS,
) -> RunSummary:
    """Run the scheduled pipeline: stage the landing files, then call ``run_from_staging``."""
    staging_summary = stage_files(warehouse, landing_dir)
    return replace(
        run_from_staging(warehouse, batch_id, options), staging=staging_summary
    )


def run_from_staging(
    warehouse: Warehouse, batch_id: str, options: LoadOptions = LENIENT_OPTIONS
) -> RunSummary:
    """Clean and load the staging table as ``batch_id``, refresh the star schema and run reports.

    The star schema is rebuilt unless ``options.extend_star`` updates it incrementally. If staging
    is empty, the run ends after cleaning. Retrying with the same batch ID loads no duplicates.
    """
    options = replace(options, keep_clean=True)
    load_summary = load_batch(warehouse, warehouse.read(STAGED), batch_id, options)
    if load_summary.status == "no_data":
        return RunSummary(load=load_summary)
    run_star_stage = report_on_star if options.extend_star else rebuild_and_report
    return RunSummary(load=load_summary, star=run_star_stage(warehouse))


def run_full_extract(
    warehouse: Warehouse, landing_dir: str, *, strict: bool = False
) -> RunSummary:
    """Run a one-off extraction that overwrites the staging, rejected, clean and returns tables."""
    staging_summary = stage_files(warehouse, landing_dir)
    return RunSummary(
        staging_summary,
        _run_full_transform(warehouse, strict=strict, limit_numbers=False),
    )


def migrate(
    warehouse: Warehouse,
    ranges: Sequence[DateRange] = ORDER_RANGES,
    *,
    strict: bool = False,
    date_forms: Sequence[DateParser] = ISO_DATE_PARSERS,
) -> RunSummary:
    """Run the one-off initial load from staging into range-partitioned orders and the star schema.

    Invalid, undated and out-of-range sales are quarantined, or fail a ``strict`` run. Sales that
    only lack a usable date still supply customers and product prices. The ``ranges`` are saved,
    so later loads append to the same tables. The migration can't be rerun after such a load.
    """
    if not all(df.isEmpty() for df in warehouse.read_all(BATCH_LOG, ORDER_ITEMS)):
        raise ValueError(
            "A migration would replace what loads have stored in this warehouse"
        )
    transform_summary = _run_full_transform(
        warehouse, strict=strict, date_forms=date_forms
    )
    if transform_summary.status == "no_data":
        save_ranges(warehouse, ranges)
    if transform_summary.status != "success":
        return RunSummary(cleaning=transform_summary)

    clean_lines = warehouse.read(CLEAN)
    quarantine_columns = {
        "fault": Grain(ranges).fault(),
        "batch_id": F.lit(UNLOGGED_BATCH),
    }
    quarantined_lines = clean_lines.withColumns(quarantine_columns).dropna(
        subset="fault"
    )
    if strict:
        raise_on_violations(dict(quarantined_lines.groupBy("fault").count().collect()))

    valid_lines = clean_lines.where(F.isnull(load_failure_reason()))
    parent_rows = prepare_validated_rows(warehouse, valid_lines, (CUSTOMERS, PRODUCTS))
    run_in_parallel(
        warehouse.spark,
        lambda: save_ranges(warehouse, ranges),
        lambda: warehouse.replace(QUARANTINE, quarantined_lines),
        lambda: append_new_rows(warehouse, parent_rows),
    )
    reload_ranged_orders(warehouse, valid_lines, ranges, waived=())
    return RunSummary(cleaning=transform_summary, star=rebuild_and_report(warehouse))


def _run_full_transform(warehouse: Warehouse, **options) -> TransformSummary:
    return transform(
        warehouse, first_key=MIGRATION_FIRST_KEY, replace_rejected=True, **options
    )
