"""Tests for parsing and staging Excel workbooks. All corrupt files here are synthetic."""

import pytest

from tests.support.compare import rows
from tests.support.files import HEADER
from tests.support.workbooks import workbook, build_workbook_from_xml
from tillhouse.jobs.staging import stage_files
from tillhouse.plans.load_risks import find_stale_csv_files
from tillhouse.sources.files import list_files
from tillhouse.sources.workbooks import scan_workbook_folder
from tillhouse.sources.xlsx import CorruptWorkbookError, read_first_sheet
from tillhouse.tables import SOURCE_FILES, STAGED

DATE_HEADER = '<row><c t="inlineStr"><is><t>Day</t></is></c></row>'


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>1.2E5</v></c>", "120000"),
        ("<c><v>12345678901234567890</v></c>", "12345678901234567890"),
        ("<c><v>2.5499999999999998</v></c>", "2.55"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="str"><f>A1</f><v>007</v></c>', "007"),
        ('<c t="d"><v>2011-03-01T10:00:00Z</v></c>', "2011-03-01 10:00:00"),
        (
            '<c t="inlineStr"><is><t> a_x000D_\n</t><rPh><t>hint</t></rPh></is></c>',
            " a\r\n",
        ),
        ('<c t="inlineStr"><is><t>_x005F_x000D_</t></is></c>', "_x000D_"),
    ],
)
def test_cells_are_read_as_strings(cell, text):
    assert read_first_sheet(build_workbook_from_xml(f"<row>{cell}</row>"), "Day") == [
        [text]
    ]


@pytest.mark.parametrize(
    ("serial", "properties", "text"),
    [
        ("40513.351388888885", "", "2010-12-01 08:26:00"),
        ("40513.999999", "", "2010-12-02 00:00:00"),
        ("39051", '<workbookPr date1904="1"/>', "2010-12-01 00:00:00"),
        ("99999999", "", "99999999"),
    ],
)
def test_serial_dates_are_converted_to_timestamps(serial, properties, text):
    content = build_workbook_from_xml(
        f"{DATE_HEADER}<row><c><v>{serial}</v></c></row>", "", properties
    )
    assert read_first_sheet(content, "Day") == [["Day"], [text]]


@pytest.mark.parametrize(
    "sheet",
    [
        "<row>",
        '<row><c t="s"><v>3</v></c></row>',
        '<row><c r="ZZZZZZZ1"><v>1</v></c></row>',
    ],
)
def test_malformed_sheets_raise_corrupt_workbook_error(sheet):
    with pytest.raises(CorruptWorkbookError):
        read_first_sheet(build_workbook_from_xml(sheet), "Day")


def test_flipped_byte_yields_correct_rows_or_corrupt_workbook_error():
    valid_bytes = workbook([["Day", "Code"], [1, "A"]], shared=True)
    expected = read_first_sheet(valid_bytes, "Day")
    for index in range(len(valid_bytes)):
        corrupt_bytes = (
            valid_bytes[:index]
            + bytes([valid_bytes[index] ^ 0xFF])
            + valid_bytes[index + 1 :]
        )
        try:
            assert read_first_sheet(corrupt_bytes, "Day") == expected
        except CorruptWorkbookError:
            continue


def test_large_sheets_preserve_row_numbers(spark, landing):
    (landing / "long.xlsx").write_bytes(
        workbook([["n"], *([n] for n in range(1, 20_002))])
    )
    scan = scan_workbook_folder(spark, str(landing))
    assert rows(scan.files) == [("long", ["n"], None)]
    expected = [(n, [str(n)]) for n in range(1, 20_002)]
    assert rows(scan.records.select("row_no", "fields")) == expected


def ledger(*invoices):
    return workbook([HEADER.split(","), *([invoice] for invoice in invoices)])


def read_staged_invoices(warehouse):
    return [row[2] for row in rows(warehouse.read(STAGED))]


def test_staging_prefers_csv_preserves_source_order_and_reports_skipped_files(
    warehouse, landing
):
    (landing / "9.xlsx").write_bytes(ledger("b", "a"))
    (landing / "10.xlsx").write_bytes(ledger("fresh"))
    (landing / "10.csv").write_text(f"{HEADER}\nstale")
    (landing / "11.csv").write_text("InvoiceNo,Quantity,UnitPrice\nlacking")
    (landing / "12.xlsx").write_bytes(ledger("cut")[:200])

    summary = stage_files(warehouse, str(landing))

    assert (summary.row_count, summary.column_count, summary.skipped_files) == (3, 8, 2)
    assert read_staged_invoices(warehouse) == ["b", "a", "stale"]
    problems = dict(
        rows(warehouse.read(SOURCE_FILES).select("source", "problem").dropna())
    )
    assert problems["11"] == "missing columns: CustomerID,InvoiceDate"
    assert problems["12"].startswith("broken workbook")


def test_staging_reuses_completed_conversions_and_retries_partial_ones(
    warehouse, landing, tmp_path
):
    converted_dir = tmp_path / "warehouse" / "converted"
    (landing / "first.xlsx").write_bytes(ledger("1"))
    stage_files(warehouse, str(landing))
    (first_csv,) = converted_dir.iterdir()
    original_mtime = first_csv.stat().st_mtime_ns

    (landing / "second.xlsx").write_bytes(ledger("2", "3"))
    (converted_dir / ".0123.partial").write_text(f"{HEADER}\n2")
    # Simulate a stale conversion with a self-referencing symlink, which fails if opened.
    (converted_dir / "withdrawn.csv").symlink_to("withdrawn.csv")
    stage_files(warehouse, str(landing))

    assert first_csv.stat().st_mtime_ns == original_mtime
    assert read_staged_invoices(warehouse) == ["1", "2", "3"]
    assert sorted(file.name for file in landing.iterdir()) == [
        "first.xlsx",
        "second.xlsx",
    ]


def test_workbooks_with_same_name_do_not_share_cached_conversion(warehouse, tmp_path):
    for folder, invoice in (
        ("monday", "1"),
        ("tuesday", "2"),
        ("tuesday", "corrected"),
    ):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "sales.xlsx").write_bytes(ledger(invoice))
        stage_files(warehouse, str(tmp_path / folder))
        assert read_staged_invoices(warehouse) == [invoice]


def test_staging_reads_large_files_in_chunks_and_reports_unsupported_paths(
    warehouse, landing
):
    invoices = list(map(str, range(200)))
    (landing / "1.csv").write_text("\n".join([HEADER, *invoices]))
    (landing / "2.xlsx").write_bytes(ledger("last"))
    (landing / "3.CSV").write_text(HEADER)
    (landing / "older").mkdir()
    assert stage_files(warehouse, str(landing), piece_bytes=200).skipped_files == 2
    assert read_staged_invoices(warehouse) == [*invoices, "last"]
    skipped_df = warehouse.read(SOURCE_FILES).dropna(subset="problem").select("source")
    assert rows(skipped_df) == [("3.CSV",), ("older",)]


def test_stale_csv_check_opens_only_sources_with_both_csv_and_workbook(spark, landing):
    (landing / "both.xlsx").write_bytes(ledger("1", "2"))
    (landing / "both.csv").write_text(f"{HEADER}\n1")
    unpaired_files = [landing / "a.xlsx", landing / "b.csv"]
    for file in unpaired_files:
        file.write_bytes(ledger("3"))
    listing = list_files(spark, str(landing))
    for file in unpaired_files:
        file.unlink()
    assert rows(find_stale_csv_files(listing)) == [("both", 1, 2, 1)]
