"""Small snapshots of edge-case rows. All values, including the corrupt ones, are synthetic.

Values are sampled from small pools so that ties, duplicates and conflicts are common.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.files import HEADER
from tests.support.workbooks import workbook
from tillhouse import tables
from tillhouse.sources.snapshot import ARCHIVED_CSV, LANDED_CSV, LANDED_WORKBOOKS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}
SNAPSHOT_TABLES = (
    ARCHIVED_CSV,
    LANDED_CSV,
    LANDED_WORKBOOKS,
    tables.STAGED,
    tables.UPLOADS,
    tables.REJECTED,
    tables.CLEAN,
    tables.RETURNS,
    *tables.NORMALISED,
)

# Value pools for each column, as (typical values, edge cases).
INVOICES = ["536365", *map(str, range(700, 740))], [
    None,
    "",
    "C700",
    "700 ",
    "é" * 50,
    "9" * 51,
]
CODES = (
    ["85123A", *(f"P{number}" for number in range(14))],
    [None, "", "85123a", "85123A ", "007", "\U0001f381", "\uff21", "K" * 51],
)
DESCRIPTIONS = (
    [f"THING {number}" for number in range(400)],
    [None, "", " ", "NA", "mug", " MUG  ", "é", "É"]
    + ['7" FRAME, RED', "a\\", "two\nlines", "x\r\ny"],
)
COUNTRIES = (
    ["Aland", "Belia", "Corvia", "Dorn", "Estor", "Fenn"],
    [None, "", "aland", "Île", "I\u0302le", "\U0001f381" * 100, "L" * 101],
)
QUANTITIES = [1, 2, 3, 12], [None, 0, -1, -4, 2**31 - 1, -(2**31)]
PRICES = (
    [0.125, 1.005, 2.55, 4.0],
    [
        None,
        0.0,
        -0.0,
        -1.5,
        0.00005,
        0.00004,
        1.00005,
        nan,
        inf,
        -inf,
        1e14,
        99999999999999.5,
    ],
)
CUSTOMERS = [17850, *range(1, 25)], [0, -3, 2**31, 2**40]
RAW_CUSTOMERS = (
    [None] * 5 + [float(number) for number in CUSTOMERS[0]],
    [
        nan,
        inf,
        1e14,
        1.9,
        -0.5,
        2.0**31 - 0.5,
        2.0**31,
        -(2.0**31) - 0.5,
        -(2.0**31) - 1,
    ],
)
TIMES = (
    [datetime(2010, 12, 1, 8) + timedelta(hours=211 * step) for step in range(45)],
    [
        None,
        datetime(2010, 11, 30, 23, 59, 59),
        datetime(2011, 6, 30, 23, 59, 59),
        datetime(2011, 7, 1),
        datetime(2011, 10, 1),
        datetime(2011, 12, 30, 12),
        datetime(2012, 1, 1),
    ],
)
DATE_TEXTS = (
    [time and str(time) for time in TIMES[0] + TIMES[1]],
    [
        "",
        "pending",
        "2011-02-30 10:00:00",
        "2011-02-03 24:00:00",
        "2011-2-3 10:00:00",
        "2011-02-03T10:00:00",
        "2011-02-03 10:00:00\n",
        " 2011-02-03 10:00:00",
        "2011-02-03",
        "3/4/2011 5:06",
        "12/30/2011 23:59",
        "13/4/2011 5:06",
    ],
)


def to_arrow_table(table, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def write_snapshot(snapshot_dir, rows_by_table):
    """Write a snapshot with the given rows per table; other tables are empty."""
    for table in SNAPSHOT_TABLES:
        arrow_table = to_arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, f"{snapshot_dir}/{table.flat_name}.parquet")
    return str(snapshot_dir)


def generate_edge_case_tables(seed, edge_case_rate=0.15):
    rng = random.Random(seed)

    def sample(pools, rate=edge_case_rate, non_null=False):
        typical_values, edge_cases = pools
        value = rng.choice(edge_cases if rng.random() < rate else typical_values)
        return sample(pools, rate, non_null) if non_null and value is None else value

    def make_raw_line(rate=edge_case_rate):
        columns = (
            INVOICES,
            CODES,
            DESCRIPTIONS,
            QUANTITIES,
            DATE_TEXTS,
            PRICES,
            RAW_CUSTOMERS,
        )
        return tuple(sample(pools, rate) for pools in (*columns, COUNTRIES))

    def make_transaction(key, quantities, require_price):
        text_fields = sample(INVOICES), sample(CODES), sample(DESCRIPTIONS)
        values = (
            sample(quantities, non_null=True),
            sample(TIMES),
            sample(PRICES, non_null=require_price),
        )
        return key, *text_fields, *values, sample(CUSTOMERS), sample(COUNTRIES)

    def sample_natural_keys(pools):
        return [
            value
            for value in sum(pools, [])
            if value is not None and rng.random() < 0.7
        ]

    def sample_sparse_keys(count):
        starts = [-(2**41), -40, 2**16 - 40, 2**40 - 40, 2**61]
        return rng.sample(
            [start + offset for start in starts for offset in range(120)], count
        )

    lines = [make_raw_line() for _ in range(300)]
    lines += rng.choices(lines[:30], k=60)
    uploads = [
        [make_raw_line(0.04) for _ in range(rng.randint(1, 5))] for _ in range(80)
    ]
    uploads += [upload[::-1] for upload in uploads[:10] * 2]
    uploads += [upload * 2 for upload in uploads[:5]]
    uploads.append([(*make_raw_line(0)[:3], 2**31, None, 1.0, 1.0, None)])
    uploads.append([(*make_raw_line(0)[:3], -(2**40), None, 1.0, 1.0, None)])
    upload_lines = [
        (upload_id, *line)
        for upload_id, upload in enumerate(uploads)
        for line in upload
    ]
    load_dates = [date(2011, month, 1) for month in (1, 2, 7, 12)] + [
        date(2011, 12, 30)
    ]
    keys = sample_sparse_keys(600)
    stored_prices = [Decimal("0.125"), Decimal("2.55"), Decimal(4)], [
        None,
        Decimal(0),
        Decimal(-1),
    ]
    return {
        ARCHIVED_CSV: _build_file_rows(_build_csv_files(lines)),
        LANDED_CSV: _build_file_rows(_build_csv_files(lines)),
        LANDED_WORKBOOKS: _build_file_rows(_build_workbooks(lines), first_id=8),
        tables.STAGED: [
            (src_ord, rng.choice(load_dates), *line)
            for src_ord, line in zip(sample_sparse_keys(len(lines)), lines)
        ],
        tables.UPLOADS: [(line_id, *line) for line_id, line in enumerate(upload_lines)],
        tables.REJECTED: lines[:20] + lines[:5],
        tables.CLEAN: [
            make_transaction(key, QUANTITIES, require_price=True) for key in keys[:220]
        ],
        tables.RETURNS: [
            make_transaction(key, ([-1, -3], QUANTITIES[1]), False)
            for key in keys[520:]
        ],
        tables.CUSTOMERS: [
            (key, sample(COUNTRIES)) for key in sample_natural_keys(CUSTOMERS)
        ],
        tables.PRODUCTS: [
            (key, sample(DESCRIPTIONS, 0.6), sample(stored_prices))
            for key in sample_natural_keys(CODES)
        ],
        tables.ORDERS: [
            (key, sample(TIMES), sample((CUSTOMERS[0], [None, 2**40])))
            for key in sample_natural_keys(INVOICES)
        ],
        tables.ORDER_ITEMS: [
            (key, sample(INVOICES), sample(CODES), sample(QUANTITIES))
            for key in keys[190:520]
        ],
    }


def _build_file_rows(contents, first_id=-1):
    return [
        (source_id, "same name", content)
        for source_id, content in enumerate(contents, first_id)
    ]


def _build_csv_files(lines):
    def to_csv(header, records, **dialect):
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows([header, *records])
        return buffer.getvalue()

    header = HEADER.split(",")
    return [
        to_csv(header, lines[:80], lineterminator="\n"),
        "\N{BYTE ORDER MARK}\r\n"
        + to_csv(header, lines[80:120], quoting=csv.QUOTE_ALL),
        to_csv(header[::-1], [line[::-1] for line in lines[120:150]]).rstrip(),
        to_csv([*header, "Quantity"], [(*line, 99) for line in lines[150:160]]),
        to_csv(header[1:], [line[1:] for line in lines[160:170]]),
        to_csv(HEADER.lower().split(","), lines[:3]),
        f'{HEADER}\n1,7" A,"b",two\n\n \n""\n,,,,,,,,,\n'
        + '2,B,c,+3,x,1e2,.5,NULL\n3,C,d,3.0,x, 1,1.,"NA"',
        f'{HEADER}\n1,A,b,1,x,1,1,Aland\n2,A,"cut off""',
        HEADER,
        "",
        "\n\r\n",
        "a,,a,d\n9223372036854775807,9223372036854775808,,-1\n-0,1,NA,1d\n",
    ]


def _build_workbooks(lines):
    def to_cell_value(value):
        if isinstance(value, str):
            return value.replace("\r", "")
        return value if value is None or abs(value) < inf else str(value)

    header = HEADER.split(",")
    cells = [list(map(to_cell_value, line)) for line in lines]
    edge_rows = [
        [536365, 85123.0, 1.5, 6, 40513.351388889, 2.55, 17850, "Aland"],
        [],
        [None, "B"],
    ]
    return [
        workbook([header, *cells[:10]]),
        workbook([header, *cells[:10]]),
        workbook([header]),
        workbook([[], header, *edge_rows, *cells[170:230]], shared=True),
        workbook([header[::-1], *(line[::-1] for line in cells[230:270])]),
        workbook([header[:5], *cells[:5]]),
        workbook([header]),
        workbook([]),
        workbook([header, *cells[:10]])[:-30],
        b"",
    ]
