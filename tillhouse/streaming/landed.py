"""Incrementally load CSV files from a landing directory into the normalised tables."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import ISO_OR_US_DATE_PARSERS
from tillhouse.grain import read_at_invoice_grain
from tillhouse.jobs.batches import LoadOptions, load_batch
from tillhouse.jobs.staging import source_position_columns, read_sources
from tillhouse.operators.merge import find_new_rows
from tillhouse.operators.skew import prepare_join_side
from tillhouse.runtime import materialise_with_metrics, scratch_table
from tillhouse.sources.files import CSV, Listing, list_files
from tillhouse.sources.records import NO_HEADER
from tillhouse.streaming.deliveries import (
    FILES_PER_BATCH,
    process_micro_batches,
    file_stream_reader,
)
from tillhouse.tables import ITEM_ORIGINS, LOADED_FILES, ORDER_ITEMS, RAW_COLUMNS
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

LANDED_LOAD_OPTIONS = LoadOptions(date_forms=ISO_OR_US_DATE_PARSERS)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_landed_files(
    warehouse: Warehouse,
    landing_dir: str,
    options: LoadOptions = LANDED_LOAD_OPTIONS,
    max_files: int = FILES_PER_BATCH,
) -> None:
    """Load each CSV file that has landed since the last call exactly once, then stop.

    Files must be complete when they appear, and a warehouse supports one landing directory. The
    stream supplies only file metadata, in micro-batches of up to ``max_files``. Each micro-batch is
    parsed as in staging and loaded as one logged batch, so a restart never loses or duplicates
    data. ``loaded_files`` records every file with its batch id and, if it was skipped, the reason.
    """

    def load_micro_batch(_: Warehouse, batch_df: DataFrame, batch_id: str) -> None:
        # The unpartitioned window is safe because it covers at most ``max_files`` rows.
        files_df = batch_df.select(
            F.regexp_extract("path", r"([^/]*)\.csv\z", 1).alias("source"),
            F.row_number()
            .over(Window.orderBy("path"))
            .cast("bigint")
            .alias("source_no"),
            F.lit(CSV).alias("origin"),
            "path",
            F.col("length").alias("size"),
        )
        parsed_df = read_sources(warehouse, Listing.of(files_df))
        is_line = F.col("row_no") > 0
        with scratch_table(parsed_df, lines=F.count_if(is_line)) as (
            scratch_df,
            metrics,
        ):
            _record_loaded_files(
                warehouse,
                scratch_df.where(~is_line).withColumn("batch_id", F.lit(batch_id)),
            )
            if metrics["lines"]:
                lines_df = scratch_df.where(is_line).select("src_ord", *RAW_COLUMNS)
                load_batch(
                    warehouse, lines_df, batch_id, replace(options, keep_origins=True)
                )

    reader = file_stream_reader(warehouse.spark, max_files).schema(_BINARY_FILE_SCHEMA)
    stream_df = reader.load(landing_dir, "binaryFile", pathGlobFilter="*.csv")
    process_micro_batches(
        warehouse, stream_df.select("path", "length"), load_micro_batch, "landed_files"
    )

    # The stream skips empty and non-CSV files, so list the directory to find them.
    skipped_listing = list_files(warehouse.spark, landing_dir).where(
        f"size = 0 OR origin <> '{CSV}'"
    )
    audit_columns = {
        "problem": F.when(F.col("origin") == CSV, NO_HEADER).otherwise(
            "not a .csv file"
        ),
        "column_count": F.lit(None),
        "batch_id": F.lit(None),
    }
    _record_loaded_files(warehouse, skipped_listing.files.withColumns(audit_columns))


def get_items_with_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the order items loaded from landed files, with their ``source`` and ``row_no``."""
    files_df = warehouse.read(LOADED_FILES).select("batch_id", "source_no", "source")
    return (
        warehouse.read(ITEM_ORIGINS)
        .withColumns(source_position_columns())
        .join(prepare_join_side(files_df), ["batch_id", "source_no"])
        .join(*read_at_invoice_grain(warehouse, ORDER_ITEMS), "transaction_id")
        .select("source", "row_no", *ORDER_ITEMS.columns)
    )


def _record_loaded_files(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Append the files that aren't already recorded in ``loaded_files``."""
    new_files_df, metrics = materialise_with_metrics(
        find_new_rows(files_df, warehouse.read(LOADED_FILES), ["source", "origin"]),
        files=F.count("*"),
        skipped=F.count("problem"),
    )
    if metrics["files"]:
        warehouse.append(LOADED_FILES, new_files_df.hint("rebalance"))
    if metrics["skipped"]:
        log.warning("Skipped %d files; %s names them", metrics["skipped"], LOADED_FILES)
