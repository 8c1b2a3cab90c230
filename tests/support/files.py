"""Character-by-character reference parsing of landed files, used to verify the Spark readers."""

import re

import pyarrow.parquet as pq

from tests.support.workbooks import parse_workbook_records

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
REQUIRED_COLUMNS = {"CustomerID", "InvoiceDate", "Quantity", "UnitPrice"}


def parse_csv_records(text):
    """Parse CSV text into records. Return None if it has an unclosed quote."""
    records = []
    record = []
    field = ""
    state = "start"
    for token in re.findall(
        r"\r\n|.", text.removeprefix("\N{BYTE ORDER MARK}"), re.S
    ) + ["\n"]:
        if state == "quoted":
            field, state = (
                (field, "closing") if token == '"' else (field + token, state)
            )
        elif token == '"' and state in ("start", "closing"):
            field = field + (token if state == "closing" else "")
            state = "quoted"
        elif token == ",":
            record = [*record, field]
            field = ""
            state = "start"
        elif token in ("\n", "\r\n"):
            if record or state != "start":
                records.append([*record, field])
            record, field, state = [], "", "start"
        else:
            field, state = field + token, "plain"
    return None if state == "quoted" else records


def value_at(record, index):
    has_value = index < len(record) and record[index] not in (
        "",
        "NA",
        "N/A",
        "NULL",
        "NaN",
    )
    return record[index] if has_value else None


def parse_integer(text, bits):
    limit = 2 ** (bits - 1)
    is_valid = (
        text and re.fullmatch(r"[+-]?[0-9]+", text) and -limit <= int(text) < limit
    )
    return int(text) if is_valid else None


def parse_decimal(text):
    try:
        return float(text) if text and set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def parse_invoice_lines(records):
    """Parse each data record into a tuple of the eight invoice fields."""
    header, *data = records or [[]]
    lines = []
    for record in data:
        invoice, stock_code, description, quantity, date, price, customer, country = (
            value_at(record, header.index(name)) if name in header else None
            for name in HEADER.split(",")
        )
        quantity = parse_integer(quantity, 32)
        price = parse_decimal(price)
        customer = parse_decimal(customer)
        lines.append(
            (invoice, stock_code, description, quantity, date, price, customer, country)
        )
    return lines


def read_landed_csv(snapshot_dir, table_name="landing_csv"):
    files = pq.read_table(f"{snapshot_dir}/{table_name}.parquet").to_pylist()
    return {file["source_id"]: parse_csv_records(file["csv_text"]) for file in files}


def read_landed_workbooks(snapshot_dir):
    files = pq.read_table(f"{snapshot_dir}/landing_workbooks.parquet").to_pylist()
    return {
        file["source_id"]: parse_workbook_records(file["xlsx_bytes"]) for file in files
    }


def extract_valid_source_lines(sources):
    """Return the invoice lines of files that have all required columns, in source order."""
    readable_files = (records for _, records in sorted(sources.items()) if records)
    valid_files = (
        records for records in readable_files if REQUIRED_COLUMNS <= set(records[0])
    )
    return [line for records in valid_files for line in parse_invoice_lines(records)]
