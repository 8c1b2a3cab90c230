"""Tests for reading and exporting CSV. The malformed files are synthetic."""

import csv
import logging
import random
from itertools import product

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows, rows
from tests.support.files import HEADER, parse_csv_records
from tillhouse.sources.csv_files import (
    export_csv,
    read_export,
    scan_csv_folder,
    scan_csv_texts,
)
from tillhouse.sources.records import extract_invoice_lines, report_skipped_files


def generate_all_strings(alphabet, max_len):
    return [
        "".join(chars)
        for size in range(max_len + 1)
        for chars in product(alphabet, repeat=size)
    ]


def assert_scan_matches_reference(scan, texts):
    parsed = {
        source: parse_csv_records(text) or [None] for source, text in texts.items()
    }
    files_df = scan.files.selectExpr("source", "header", "problem IS NOT NULL")
    assert_same_rows(
        files_df,
        [(source, header, not header) for source, (header, *_) in parsed.items()],
    )
    assert_same_rows(
        scan.records.select("source", "row_no", "header", "fields"),
        [
            (source, row_no, header, record)
            for source, (header, *records) in parsed.items()
            for row_no, record in enumerate(records, start=1)
        ],
    )


def scan_texts(spark, texts):
    files = pa.table({"source": list(texts), "text": list(texts.values())})
    return scan_csv_texts(spark.createDataFrame(files))


def test_scan_matches_reference_parser_for_all_short_inputs(spark):
    texts = dict(enumerate(generate_all_strings('a,"\n\r', 6)))
    assert_scan_matches_reference(scan_texts(spark, texts), texts)


def test_very_long_fields_and_records(spark):
    texts = {1: 'h\n"' + 'a""\n' * 50_000 + '"\n' + '"b",' * 50_000}
    assert_scan_matches_reference(scan_texts(spark, texts), texts)


@pytest.mark.parametrize("piece_bytes", [7, 60])
def test_chunked_scan_of_large_files_matches_reference(spark, landing, piece_bytes):
    rng = random.Random(piece_bytes)
    tokens = ["a", "é", ",", '"', '""', ',"', "\n", "\n", "\r\n"]
    texts = {str(n): "".join(rng.choices(tokens, k=piece_bytes * 4)) for n in range(25)}
    texts |= {
        "empty": "",
        "small": "h\n1",
        "blank": "\n" * 70,
        "marked": "\N{BYTE ORDER MARK}" + "\r\n" * 40 + '"h\n1",h2\n1,2',
        "one long field": 'h\n"' + "line\n" * 40 + '"\nlast',
        "one long line": "h\n" + "x" * 200 + "\nlast\n",
    }
    for source, text in texts.items():
        (landing / f"{source}.csv").write_bytes(text.encode())
    assert_scan_matches_reference(
        scan_csv_folder(spark, str(landing), piece_bytes), texts
    )


def test_large_file_is_split_across_partitions(spark, landing):
    (landing / "large.csv").write_text("h\n" + "1\n" * 4000)
    records_df = scan_csv_folder(spark, str(landing), piece_bytes=200).records
    counts_df = (
        records_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in rows(counts_df)]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 1000


def test_small_files_are_packed_into_few_partitions(spark, landing):
    for source in range(300):
        (landing / f"{source}.csv").write_text("h\n1")
    records_df = scan_csv_folder(spark, str(landing)).records
    assert records_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert records_df.count() == 300


def test_null_markers_are_configurable(spark):
    scan = scan_texts(spark, {1: f"{HEADER}\nNA,-,,-999,,1,2,-"})
    assert rows(extract_invoice_lines(scan.records, null_markers=["-", "-999"])) == [
        (1, 1, "NA", None, "", None, "", 1.0, 2.0, None)
    ]


def test_unreadable_files_are_reported_and_other_files_ignored(spark, landing, caplog):
    files = {
        "cut.csv": 'h\n"open',
        "sound.csv": "h\n1",
        "notes.txt": '"',
        ".hidden.csv": "",
    }
    for name, text in files.items():
        (landing / name).write_text(text)
    with caplog.at_level(logging.WARNING):
        assert report_skipped_files(scan_csv_folder(spark, str(landing)).files) == 1
    assert "'cut': 'unclosed quote'" in caplog.text


def test_export_round_trips_through_read_export_and_stdlib_csv(spark, tmp_path):
    texts = [*generate_all_strings('a ,"\\\n\r#', 4)]
    texts += ["NA", "NULL", 'a\0"b', "007", "\t", "見本 🎁", "x" * 100_000]
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        None,
    ]
    values = [(text, numbers[index % 6], text) for index, text in enumerate(texts)]
    schema = "first string, number double, last string"
    export_csv(spark.createDataFrame(values, schema), str(tmp_path))

    expected = [(first or None, number, last or None) for first, number, last in values]
    assert_same_rows(read_export(spark, str(tmp_path), schema), expected)
    stdlib_rows = []
    for file in tmp_path.glob("v1/part-*"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            stdlib_rows += [
                (row["first"], row["last"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(stdlib_rows) == sorted(zip(texts, texts))


def test_only_successful_export_replaces_previous_version(spark, tmp_path):
    unrelated_file = tmp_path / "keepsake.txt"
    unrelated_file.write_text("kept")
    for size in (5, 2):
        export_csv(spark.range(size), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        export_csv(
            spark.range(1).selectExpr("bigint(raise_error('lost')) AS id"),
            str(tmp_path),
        )
    assert rows(read_export(spark, str(tmp_path), "id bigint")) == [(0,), (1,)]
    assert unrelated_file.read_text() == "kept"
