"""List, read and write individual files.

Spark's built-in sources skip empty files, can't read a byte range and can't control output file
names. Landing directories need all three, so these helpers use Arrow's filesystems, which also
work inside tasks.
"""

import os
import re
import sys
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse import folders
from tillhouse.runtime import materialise_with_metrics

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3"}
# Estimated cost of opening a file, as an equivalent number of bytes parsed.
_FILE_OPEN_COST_BYTES = 64 * 1024
_BYTES_PER_TASK = 64 * 1024 * 1024
_BYTES_PER_BATCH = 4 * 1024 * 1024
_FILES_PER_BATCH = 10_000

CSV, WORKBOOK, OTHER = "csv", "workbook", "other"
_ORIGIN_BY_SUFFIX = {".csv": CSV, ".xlsx": WORKBOOK}
_SOURCE_FIELDS = {"source": pa.string(), "source_no": pa.int64(), "origin": pa.string()}
_LISTING_SCHEMA = pa.schema(
    _SOURCE_FIELDS
    | {
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "paired": pa.bool_(),
    }
)
_TEXT_SCHEMA = pa.schema(_SOURCE_FIELDS | {"problem": pa.string(), "text": pa.binary()})


@dataclass(frozen=True)
class Listing:
    """A manifest of files to read, with upper bounds on their count and sizes.

    ``files`` has one row per file: ``source`` (file name without extension), ``source_no``,
    ``origin`` (file type), ``path`` and ``size``.
    """

    files: DataFrame
    file_count: int
    total_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, files: DataFrame) -> "Listing":
        """Build a listing by checkpointing ``files``, so every consumer sees the same manifest."""
        manifest, metrics = materialise_with_metrics(
            files,
            file_count=F.count("*"),
            total_bytes=F.zeroifnull(F.sum("size")),
            largest_bytes=F.zeroifnull(F.max("size")),
        )
        return cls(manifest, **metrics)

    def where(self, condition: str) -> "Listing":
        return replace(self, files=self.files.where(condition))

    def spread(self, bytes_per_task: int = _BYTES_PER_TASK) -> DataFrame:
        """Repartition ``files`` based on estimated read cost, which Spark can't infer from paths."""
        parallelism = self.files.sparkSession.sparkContext.defaultParallelism
        cost_bytes = self.total_bytes + self.file_count * _FILE_OPEN_COST_BYTES
        return self.files.repartition(max(parallelism, cost_bytes // bytes_per_task))


def list_files(spark: SparkSession, input_dir: str) -> Listing:
    """List ``input_dir`` once, non-recursively, in a single task, skipping entries hidden from Spark.

    ``source_no`` is assigned in name order, with numeric names sorted numerically. The listing also
    has each file's ``modified`` time and a ``paired`` flag for sources with both a CSV and a workbook.
    """
    input_dir = folders.qualify_path(spark, input_dir)

    def list_entries(_):
        file_system, path = _resolve_filesystem(input_dir)
        entries = file_system.get_file_info(pyarrow.fs.FileSelector(path))
        file_infos = {
            _get_source_and_origin(entry): entry
            for entry in entries
            if entry.base_name[0] not in "._"
        }
        rows = (
            {
                "source": source,
                "source_no": source_no,
                "origin": origin,
                "path": f"{input_dir}/{file_infos[source, origin].base_name}",
                "size": file_infos[source, origin].size or 0,
                "modified": file_infos[source, origin].mtime_ns,
                "paired": origin != OTHER
                and {(source, CSV), (source, WORKBOOK)} <= file_infos.keys(),
            }
            for source_no, (source, origin) in enumerate(
                sorted(file_infos, key=_source_sort_key)
            )
        )
        while batch := list(islice(rows, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, _LISTING_SCHEMA)

    single_partition = spark.range(1, numPartitions=1)
    return Listing.of(
        single_partition.mapInArrow(list_entries, from_arrow_schema(_LISTING_SCHEMA))
    )


def read_texts(
    listing: Listing, read_fn: Callable[[dict], tuple[bytes, str | None]]
) -> DataFrame:
    """Read each listed file with ``read_fn`` and return its UTF-8 ``text`` and any ``problem``."""

    def read_batches(batches):
        rows, batch_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            content, problem = read_fn(file)
            rows.append(file | {"text": content, "problem": problem})
            if (batch_bytes := batch_bytes + len(content)) >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _TEXT_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _TEXT_SCHEMA)

    texts = listing.spread().mapInArrow(read_batches, from_arrow_schema(_TEXT_SCHEMA))
    return texts.withColumn("text", F.col("text").cast("string"))


def read_file(uri: str) -> bytes:
    """Return the contents of the file at a fully qualified URI."""
    with open_file(uri) as file:
        return file.read()


def open_file(uri: str) -> pa.NativeFile:
    """Open the file at a fully qualified URI for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def write_file(uri: str, content: bytes) -> None:
    """Write a file atomically, by writing to a hidden temporary file and renaming it.

    A killed, retried or speculative task therefore never exposes a partial file to readers.
    """
    file_system, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def write_files(files: DataFrame, output_dir: str) -> None:
    """Write each row's binary ``content`` to ``output_dir`` under its ``name``, from the executors."""
    spark = files.sparkSession
    output_dir = folders.qualify_path(spark, output_dir)
    folders.make_dirs(spark, output_dir)

    def write_batches(batches):
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                write_file(f"{output_dir}/{name.as_py()}", content.as_py())
            yield batch.select(["name"])

    written = files.select("name", "content").mapInArrow(write_batches, "name string")
    written.write.format("noop").mode("append").save()


def _get_source_and_origin(entry: pyarrow.fs.FileInfo) -> tuple[str, str]:
    stem, suffix = os.path.splitext(entry.base_name)
    is_source = entry.is_file and suffix in _ORIGIN_BY_SUFFIX
    return (stem, _ORIGIN_BY_SUFFIX[suffix]) if is_source else (entry.base_name, OTHER)


def _source_sort_key(named: tuple[str, str]) -> tuple:
    is_number = re.fullmatch(r"[+-]?[0-9]+", named[0]) is not None
    return is_number, int(named[0]) if is_number else 0, named


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    arrow_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    return pyarrow.fs.FileSystem.from_uri(arrow_uri)
