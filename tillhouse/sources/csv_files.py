"""Read landed CSV files and export tables as CSV.

Landed files bypass Spark's CSV source, which assumes one column order for a whole directory and
can't number records or detect a file truncated inside a quoted field.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import folders
from tillhouse.functions import csv_text
from tillhouse.functions.amounts import nan_to_null
from tillhouse.runtime import union_all
from tillhouse.sources.files import CSV, Listing, list_files, read_file, read_texts
from tillhouse.sources.large_csv import UNCLOSED_QUOTE, scan_in_chunks
from tillhouse.sources.records import NO_HEADER, ScanResult

# Larger files are split into chunks of about this size and read by multiple tasks.
CHUNK_BYTES = 16 * 1024 * 1024
# Most readers can't split a CSV file with multiline fields, so limit the size of exported files.
_ROWS_PER_EXPORTED_FILE = 1_000_000

# Doubled quotes instead of backslash escapes, and no trimming: the dialect that other tools expect.
_EXPORT_DIALECT = {
    "header": True,
    "escape": '"',
    # The default is NUL, which would cause a NUL character before a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def parse_csv_texts(texts: DataFrame) -> DataFrame:
    """Parse each file's ``text`` into one row per record, with ``row_no``, ``fields`` and ``header``.

    Every file produces a row 0. An unreadable file produces only that row, with the reason in
    ``problem``. An existing ``problem`` in ``texts`` takes precedence.
    """
    records = F.when(F.isnull("problem"), csv_text.records(F.col("text")))
    return (
        _with_header(texts)
        .select("*", F.posexplode_outer(records).alias("row_no", "record"))
        .withColumn("row_no", F.zeroifnull("row_no").cast("bigint"))
        .withColumn("fields", csv_text.fields(F.col("record")))
        .drop("text", "record")
    )


def scan_csv_texts(texts: DataFrame) -> ScanResult:
    """Scan CSV content from a DataFrame with one ``source`` and ``text`` row per file."""
    texts = texts.selectExpr("source", "text", "string(NULL) AS problem")
    records = parse_csv_texts(texts).where("row_no > 0")
    return ScanResult(
        files=_with_header(texts).select("source", "header", "problem"),
        records=records.select("source", "header", "row_no", "fields"),
    )


def scan_csv_files(listing: Listing, piece_bytes: int = CHUNK_BYTES) -> ScanResult:
    """Scan the listed UTF-8 ``<source>.csv`` files, chunking those larger than ``piece_bytes``."""
    listing = listing.where(f"origin = '{CSV}'")
    small_files = listing.where(f"size <= {piece_bytes}")
    scans = [
        scan_csv_texts(
            read_texts(small_files, lambda file: (read_file(file["path"]), None))
        )
    ]
    if listing.largest_bytes > piece_bytes:
        scans.append(scan_in_chunks(listing, piece_bytes))
    return ScanResult(
        files=union_all(scan.files for scan in scans),
        records=union_all(scan.records for scan in scans),
    )


def scan_csv_folder(
    spark: SparkSession, input_dir: str, piece_bytes: int = CHUNK_BYTES
) -> ScanResult:
    """Scan all CSV files in ``input_dir``, non-recursively."""
    return scan_csv_files(list_files(spark, input_dir), piece_bytes)


def export_csv(df: DataFrame, export_dir: str) -> str:
    """Write ``df`` as CSV files with headers and return the output directory.

    Each export is a new version under ``export_dir`` that replaces the previous one only once it is
    complete, so a failed export or a wrong path causes no data loss. Nulls, NaNs and empty strings
    are all written as empty fields; every other value is preserved exactly.
    """
    exports = folders.VersionedDataset(df.sparkSession, export_dir)
    version = exports.begin()
    double_columns = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    writer = df.withColumns(double_columns).write.options(
        **_EXPORT_DIALECT, emptyValue="", maxRecordsPerFile=_ROWS_PER_EXPORTED_FILE
    )
    writer.csv(exports.location(version), mode="append")
    exports.publish(version)
    return exports.location(version)


def read_export(spark: SparkSession, export_dir: str, schema: str) -> DataFrame:
    """Read the current export in ``export_dir``, failing on values that don't match ``schema``."""
    exports = folders.VersionedDataset(spark, export_dir)
    reader = spark.read.options(**_EXPORT_DIALECT, multiLine=True, mode="FAILFAST")
    return reader.schema(schema).csv(exports.location(exports.current()))


def _with_header(texts: DataFrame) -> DataFrame:
    """Add each file's parsed ``header``, or set ``problem`` if the file is malformed."""
    text = F.col("text")
    parse_error = F.when(~csv_text.has_closed_quotes(text), UNCLOSED_QUOTE)
    return (
        texts.withColumn("text", csv_text.strip_byte_order_mark(text))
        .withColumn("header", csv_text.header(text))
        .withColumn(
            "problem",
            F.coalesce("problem", parse_error.when(F.isnull("header"), NO_HEADER)),
        )
        .withColumn("header", F.when(F.isnull("problem"), F.col("header")))
    )
