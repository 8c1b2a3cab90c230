"""Extract CSV files and workbooks from a landing directory into the staging table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import prepare_join_side
from tillhouse.runtime import union_all
from tillhouse.sources.csv_files import CHUNK_BYTES, parse_csv_texts
from tillhouse.sources.files import (
    CSV,
    WORKBOOK,
    Listing,
    list_files,
    read_file,
    read_texts,
)
from tillhouse.sources.large_csv import scan_in_chunks
from tillhouse.sources.records import (
    NULL_MARKERS,
    extract_invoice_lines,
    missing_columns,
)
from tillhouse.sources.workbooks import make_csv_converter
from tillhouse.tables import FILE_COLUMNS, REQUIRED_COLUMNS, SOURCE_FILES, STAGED
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

UNSUPPORTED_FILE_REASON = "not a .csv or .xlsx file"
# A line's ``src_ord`` is ``source_no * _ROWS_PER_SOURCE + row_no``.
_ROWS_PER_SOURCE = 10**11


@dataclass(frozen=True)
class StagingSummary:
    """The staging table's size after an extraction, and the number of files skipped."""

    staging_table: str
    row_count: int
    column_count: int
    skipped_files: int


def stage_files(
    warehouse: Warehouse,
    landing_dir: str,
    *,
    load_date: date | None = None,
    required: Sequence[str] = REQUIRED_COLUMNS,
    null_markers: Sequence[str] = NULL_MARKERS,
    piece_bytes: int = CHUNK_BYTES,
) -> StagingSummary:
    """Overwrite the staging table with the lines from every source in ``landing_dir``.

    A source is ``<name>.csv``, falling back to ``<name>.xlsx``. Workbooks are slow to decode, so
    each is converted once and its CSV cached in the warehouse; ``landing_dir`` is never modified.
    Sources are staged in name order, with numeric names sorted numerically. Files that are
    unreadable or lack a ``required`` column are skipped, as are other file types and directories.
    All of them are recorded in ``source_files``.

    The directory is listed once, and each source is parsed and validated in a single pass.
    """
    sources = list_files(warehouse.spark, landing_dir).where(
        f"NOT paired OR origin = '{CSV}'"
    )
    rows = read_sources(warehouse, sources, required, null_markers, piece_bytes)
    (staged_version, source_files_version), metrics = warehouse.draft_together(
        rows.withColumn("load_date", F.lit(load_date)),
        {STAGED: F.col("row_no") > 0, SOURCE_FILES: F.col("row_no") == 0},
        skipped=F.count("problem"),
    )
    warehouse.publish(staged_version, source_files_version)
    if metrics["skipped"]:
        log.warning("Skipped %d files; %s names them", metrics["skipped"], SOURCE_FILES)
    summary = StagingSummary(
        str(STAGED), staged_version.row_count, len(FILE_COLUMNS), metrics["skipped"]
    )
    log.info("%s", summary)
    return summary


def read_sources(
    warehouse: Warehouse,
    sources: Listing,
    required: Sequence[str] = REQUIRED_COLUMNS,
    null_markers: Sequence[str] = NULL_MARKERS,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one ``source_files`` row per source (``row_no`` 0) plus the lines of valid sources."""
    convert_workbook = make_csv_converter(
        warehouse.spark, f"{warehouse.root}/converted"
    )

    def read_as_csv(file: dict) -> tuple[bytes, str | None]:
        if file["origin"] == WORKBOOK:
            return convert_workbook(file)
        return (
            (read_file(file["path"]), None)
            if file["origin"] == CSV
            else (b"", UNSUPPORTED_FILE_REASON)
        )

    is_large = f"origin = '{CSV}' AND size > {piece_bytes}"
    parsed_dfs = [
        parse_csv_texts(read_texts(sources.where(f"NOT ({is_large})"), read_as_csv))
    ]
    if sources.largest_bytes > piece_bytes:
        large_sources = sources.where(is_large)
        scan = scan_in_chunks(large_sources, piece_bytes)
        scanned_rows = union_all(
            [scan.files.withColumn("row_no", F.lit(0)), scan.records]
        )
        source_metadata = prepare_join_side(
            large_sources.files.select("source", "source_no", "origin")
        )
        parsed_dfs.append(scanned_rows.join(source_metadata, "source"))

    missing_names = F.nullif(missing_columns(F.col("header"), required), F.lit(""))
    annotated_rows = union_all(parsed_dfs).withColumns(
        {
            "column_count": F.array_size("header"),
            "problem": F.coalesce(
                "problem", F.concat(F.lit("missing columns: "), missing_names)
            ),
            "src_ord": F.col("source_no") * _ROWS_PER_SOURCE + F.col("row_no"),
        }
    )
    return extract_invoice_lines(
        annotated_rows.where("row_no = 0 OR problem IS NULL"), null_markers
    )


def source_position_columns() -> dict[str, Column]:
    """Return expressions that decode ``src_ord`` into ``source_no`` and ``row_no``."""
    return {
        "source_no": F.expr(f"src_ord DIV {_ROWS_PER_SOURCE}"),
        "row_no": F.col("src_ord") % _ROWS_PER_SOURCE,
    }


def read_staged_sources(warehouse: Warehouse) -> DataFrame:
    """Return each source of the last extraction with its status and current staged row count."""
    row_counts = (
        warehouse.read(STAGED)
        .withColumns(source_position_columns())
        .groupBy("source_no")
        .count()
    )
    is_staged = F.isnull("problem")
    return (
        warehouse.read(SOURCE_FILES)
        .join(row_counts, "source_no", "left")
        .select(
            "source",
            "origin",
            F.when(is_staged, "staged").otherwise("unreadable").alias("status"),
            F.when(is_staged, F.zeroifnull("count")).alias("row_count"),
            "column_count",
        )
    )
