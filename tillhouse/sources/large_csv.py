"""Read large CSV files in parallel, even when they contain multiline fields.

A task that starts in the middle of a file can't know whether it is inside a quoted field, so the
first pass summarises each chunk of lines for both initial quote states. Window functions over these
small summaries resolve each chunk's actual state, last record boundary and preceding record count.
The second pass reads splits aligned to record boundaries. File contents are never shuffled.
"""

import codecs
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import csv_text
from tillhouse.runtime import materialise
from tillhouse.sources.files import Listing, open_file
from tillhouse.sources.records import NO_HEADER, ScanResult

UNCLOSED_QUOTE = "unclosed quote"


def scan_in_chunks(listing: Listing, chunk_bytes: int) -> ScanResult:
    """Scan only the listed files that are larger than ``chunk_bytes``."""
    num_partitions = listing.total_bytes // (4 * chunk_bytes) + 1
    chunks = listing.files.where(F.col("size") > chunk_bytes).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(chunk_bytes)))
    )
    chunks = materialise(
        _resolve_quote_state(
            _summarise_chunks(chunks.repartition(num_partitions), chunk_bytes)
        )
    )

    file_window = Window.partitionBy("source").orderBy("offset")
    splits = chunks.where("records > 0").select(
        "source",
        "path",
        F.coalesce(F.lag("end").over(file_window), _position(F.lit(0))).alias("begin"),
        "end",
        (F.sum("records").over(file_window) - F.col("records")).alias("records_before"),
    )
    headers = _with_range_text(
        splits.where("records_before = 0").repartition(num_partitions)
    ).select("source", csv_text.header(F.col("text")).alias("header"))
    eof_states = chunks.groupBy("source").agg(
        F.max_by("ends_open", "offset").alias("unclosed")
    )
    problem = F.when(F.col("unclosed"), UNCLOSED_QUOTE).when(
        F.isnull("header"), NO_HEADER
    )
    files = materialise(
        eof_states.join(headers, "source", "left").select(
            "source",
            F.when(~F.col("unclosed"), F.col("header")).alias("header"),
            problem.alias("problem"),
        )
    )

    valid_splits = splits.join(files.where("problem IS NULL"), "source").repartition(
        num_partitions
    )
    records = _with_range_text(valid_splits).select(
        "*", F.posexplode(csv_text.records(F.col("text"))).alias("index", "record")
    )
    numbered_records = records.select(
        "source",
        "header",
        (F.col("records_before") + F.col("index")).alias("row_no"),
        csv_text.fields(F.col("record")).alias("fields"),
    )
    return ScanResult(files, numbered_records.where("row_no > 0"))


def _position(offset: Column, lines: Column | int = 0) -> Column:
    """Build a file position: ``lines`` lines past the first line starting at or after ``offset``."""
    return F.struct(offset.cast("bigint").alias("offset"), F.lit(lines).alias("lines"))


def _summarise_chunks(chunks: DataFrame, chunk_bytes: int) -> DataFrame:
    """Summarise each chunk's complete records, starting both ``outside`` and ``inside`` a quote."""
    offset = F.col("offset")

    def summarise(text: Column) -> Column:
        complete_records = csv_text.trim_to_complete_records(text)
        ends_in_quote = ~csv_text.has_closed_quotes(text)
        last_record_end = _position(
            offset, F.regexp_count(complete_records, F.lit("\n"))
        )
        return F.struct(
            ends_in_quote.alias("ends_open"),
            F.size(csv_text.records(complete_records)).alias("records"),
            F.when(ends_in_quote, last_record_end).otherwise(F.col("end")).alias("end"),
        )

    bounds = {"begin": _position(offset), "end": _position(offset + chunk_bytes)}
    return _with_range_text(chunks.withColumns(bounds)).select(
        "source",
        "path",
        "offset",
        summarise(F.col("text")).alias("outside"),
        summarise(F.concat(F.lit('"'), "text")).alias("inside"),
    )


def _resolve_quote_state(summaries: DataFrame) -> DataFrame:
    """Select each chunk's summary based on the quote state at the end of the previous chunk.

    A chunk either ends in the same state for both initial states, which starts a new run, or it
    preserves or flips its initial state. Within a run, the state is thus the parity of a running sum.
    """
    file_window = Window.partitionBy("source").orderBy("offset")
    run_window = Window.partitionBy("source", "run").orderBy("offset")
    run_id = F.count_if(F.col("outside.ends_open") == F.col("inside.ends_open")).over(
        file_window
    )
    ends_in_quote = F.count_if("outside.ends_open").over(run_window) % 2 == 1
    resolved = F.when(F.lag("left_open").over(file_window), F.col("inside")).otherwise(
        F.col("outside")
    )
    return (
        summaries.withColumn("run", run_id)
        .withColumn("left_open", ends_in_quote)
        .withColumn("settled", resolved)
        .select("source", "path", "offset", "settled.*")
    )


def _with_range_text(ranges: DataFrame) -> DataFrame:
    """Add the ``text`` between the positions ``begin`` and ``end`` of the file at ``path``."""

    def seek(file, offset, lines):
        file.seek(max(min(offset, file.seek(0, io.SEEK_END)) - 1, 0))
        for _ in range(lines + (offset > 0)):
            file.readline()
        return file.tell()

    def read_batches(batches):
        for batch in batches:
            for index, row in enumerate(
                batch.select(["path", "begin", "end"]).to_pylist()
            ):
                with io.BufferedReader(open_file(row["path"])) as file:
                    end, begin = seek(file, **row["end"]), seek(file, **row["begin"])
                    content = file.read(end - begin)
                if begin == 0:
                    content = content.removeprefix(codecs.BOM_UTF8)
                yield batch.slice(index, 1).append_column(
                    "text", pa.array([content], pa.binary())
                )

    output_schema = ranges.withColumn("text", F.lit(None).cast("binary")).schema
    return ranges.mapInArrow(read_batches, output_schema).withColumn(
        "text", F.col("text").cast("string")
    )
