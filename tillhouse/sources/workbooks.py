"""Read directories of Excel workbooks and convert them to CSV.

The unit of work is one workbook. Excel's limit of 1,048,576 rows per sheet bounds the task size.
"""

import csv
import hashlib
import io
from collections.abc import Callable
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse import folders
from tillhouse.runtime import materialise
from tillhouse.sources.files import WORKBOOK, Listing, list_files, read_file, write_file
from tillhouse.sources.records import NO_HEADER, ScanResult
from tillhouse.sources.xlsx import CorruptWorkbookError, read_first_sheet

DATE_COLUMN = "InvoiceDate"
_BYTES_PER_TASK = 16 * 1024 * 1024
_RECORDS_PER_ROW = 10_000


def scan_workbooks(listing: Listing) -> ScanResult:
    """Scan the first sheet of each listed ``<source>.xlsx``, decoding it once."""
    record_type = pa.list_(pa.string())
    decoded_schema = pa.schema(
        {
            "source": pa.string(),
            "problem": pa.string(),
            "header": record_type,
            "first_row": pa.int64(),
            "records": pa.list_(record_type),
        }
    )

    def read_record_chunks(path):
        try:
            sheet = read_first_sheet(read_file(path), DATE_COLUMN)
        except CorruptWorkbookError as exc:
            return [{"first_row": 1, "problem": str(exc)}]
        if not sheet:
            return [{"first_row": 1, "problem": NO_HEADER}]
        return (
            {
                "first_row": start,
                "header": sheet[0],
                "records": sheet[start : start + _RECORDS_PER_ROW],
            }
            for start in range(1, max(len(sheet), 2), _RECORDS_PER_ROW)
        )

    def decode_batches(batches):
        for batch in batches:
            for file_info in batch.to_pylist():
                for chunk in read_record_chunks(file_info["path"]):
                    yield pa.RecordBatch.from_pylist(
                        [file_info | chunk], decoded_schema
                    )

    workbooks = listing.where(f"origin = '{WORKBOOK}'")
    decoded_df = materialise(
        workbooks.spread(_BYTES_PER_TASK).mapInArrow(
            decode_batches,
            "source string, problem string, header array<string>, first_row bigint, "
            "records array<array<string>>",
        )
    )
    records_df = decoded_df.select(
        "*", F.posexplode("records").alias("index", "fields")
    )
    return ScanResult(
        files=decoded_df.where("first_row = 1").select("source", "header", "problem"),
        records=records_df.selectExpr(
            "source", "header", "first_row + index AS row_no", "fields"
        ),
    )


def scan_workbook_folder(spark: SparkSession, input_dir: str) -> ScanResult:
    """Scan all workbooks in ``input_dir``, non-recursively."""
    return scan_workbooks(list_files(spark, input_dir))


def make_csv_converter(
    spark: SparkSession, cache_dir: str
) -> Callable[[dict], tuple[bytes, str | None]]:
    """Build an executor-side function that returns a workbook's first sheet as CSV, or an error.

    Each CSV is cached in ``cache_dir`` under a hash of the workbook's full path, size and
    modification time, which avoids repeated decoding and key collisions. A lookup opens only that
    cache file. Writes are atomic, so an interrupted conversion is simply redone.
    """
    cache_dir = folders.qualify_path(spark, cache_dir)
    folders.make_dirs(spark, cache_dir)

    def convert_to_csv(file_info: dict) -> tuple[bytes, str | None]:
        cache_key = "{path} {size} {modified}".format(**file_info)
        cache_path = f"{cache_dir}/{hashlib.sha256(cache_key.encode()).hexdigest()}.csv"
        with suppress(FileNotFoundError):
            return read_file(cache_path), None
        try:
            sheet = read_first_sheet(read_file(file_info["path"]), DATE_COLUMN)
        except CorruptWorkbookError as exc:
            return b"", str(exc)
        buffer = io.StringIO()
        csv.writer(buffer).writerows(sheet)
        content = buffer.getvalue().encode()
        write_file(cache_path, content)
        return content, None

    return convert_to_csv
