"""Command-line interface. Each subcommand runs one job and prints its summary."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime
from pathlib import Path
from pprint import pprint

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DATE_PARSERS, DateParser
from tillhouse.functions.ranges import DateRange
from tillhouse.jobs import layouts
from tillhouse.jobs.archive import reload_archive
from tillhouse.jobs.batches import LoadOptions, load_deliveries
from tillhouse.jobs.normalise import normalise
from tillhouse.jobs.reporting import STANDARD_REPORTS, run_sql
from tillhouse.jobs.rolling import roll_ranges, store_by_range
from tillhouse.jobs.runs import FILE_LOAD_OPTIONS, migrate, run_from_files
from tillhouse.jobs.staging import stage_files
from tillhouse.jobs.star import rebuild_and_report
from tillhouse.jobs.transform import transform
from tillhouse.jobs.uploads import load_uploads
from tillhouse.jobs.withdrawal import roll_back_batch
from tillhouse.operators.constraints import IntegrityError
from tillhouse.queries import find_queries
from tillhouse.session import build_session
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.jdbc import Database, with_read_slice
from tillhouse.streaming.deliveries import read_deliveries
from tillhouse.streaming.landed import ingest_landed_files
from tillhouse.streaming.lines import deduplicate_stream, route_to_folders
from tillhouse.streaming.tables import (
    refresh_daily_revenue,
    refresh_latest_products,
    ingest_deliveries,
)
from tillhouse.tables import ALL_TABLES, STAGED, UPLOADS
from tillhouse.warehouse import Warehouse

_TABLES = {str(table): table for table in ALL_TABLES}
_QUERIES = find_queries()
_DATABASE_WRITERS = {
    "replace": Database.replace,
    "refill": Database.refill,
    "append": Database.append,
}
_STREAMS = {
    "load": lambda *args, date_forms: ingest_deliveries(
        *args, LoadOptions(date_forms=date_forms)
    ),
    "daily-revenue": refresh_daily_revenue,
    "latest-products": refresh_latest_products,
}
_FORWARDERS = {"routed": route_to_folders, "distinct": deduplicate_stream}


def _parse_date_formats(names: str) -> list[DateParser]:
    if unknown := set(names.split(",")) - {"all", *DATE_PARSERS}:
        raise argparse.ArgumentTypeError(
            f"unknown spelling: {', '.join(sorted(unknown))}"
        )
    return [
        parser
        for name, parser in DATE_PARSERS.items()
        if {name, "all"} & set(names.split(","))
    ]


def _parse_date_range(text: str) -> DateRange:
    name, start, end = text.split(",")
    return DateRange(name, datetime.fromisoformat(start), datetime.fromisoformat(end))


_ARGUMENTS = {
    "landing": {"help": "folder of .csv and .xlsx files"},
    "lines": {"help": "folder of Parquet files of raw lines"},
    "folder": {"help": "where to write"},
    "table": {
        "choices": _TABLES,
        "metavar": "table",
        "help": "such as olap.fact_sales",
    },
    "report": {"choices": STANDARD_REPORTS},
    "stream": {"choices": _STREAMS},
    "kind": {"choices": _FORWARDERS},
    "query": {"choices": _QUERIES, "metavar": "query", "help": "one of %(choices)s"},
    "connection": {
        "type": Path,
        "help": "JSON file with the JDBC url and options such as user",
    },
    "name": {"help": "the table's name in the database"},
    "statement": {"help": "SQL text, with parameters written as :name"},
    "--param": {
        "action": "append",
        "default": [],
        "nargs": 2,
        "metavar": ("NAME", "VALUE"),
    },
    "--output": {"help": "a new folder for all result rows, as Parquet"},
    "--mode": {"choices": _DATABASE_WRITERS, "default": "refill"},
    "--plain": {
        "action": "store_true",
        "help": "leave out the column by which imports split it",
    },
    "--split-by": {
        "help": "an integer column by which to read a table that publish didn't write"
    },
    "--batch-id": {
        "required": True,
        "help": "repeat it to retry without loading twice",
    },
    "--load-date": {"type": date.fromisoformat, "help": "the day of the delivery"},
    "--strict": {
        "action": "store_true",
        "help": "fail on faulty lines instead of carrying on",
    },
    "--date-forms": {
        "type": _parse_date_formats,
        "default": "iso,slashed",
        "help": f"accepted spellings: all, or some of {','.join(DATE_PARSERS)} (%(default)s)",
    },
    "--extend-star": {
        "action": "store_true",
        "help": "add to the star as part of the load",
    },
    "--reversible": {
        "action": "store_true",
        "help": "keep what it takes to withdraw batches",
    },
    "--open": {
        "dest": "ranges",
        "type": _parse_date_range,
        "action": "append",
        "default": [],
        "metavar": "NAME,START,END",
    },
    "--retire": {"action": "append", "default": [], "metavar": "NAME"},
    "batch_id": {"help": "as in audit.batch_log"},
    "customerid": {"type": int},
    "invoiceno": {},
    "stockcode": {},
    "start": {"type": datetime.fromisoformat, "help": "the period's first moment"},
    "end": {"type": datetime.fromisoformat, "help": "the first moment after it"},
}
_LOAD_OPTIONS = ["--strict", "--date-forms", "--extend-star", "--reversible"]


def _cmd_run(warehouse, landing, batch_id, **options):
    """stage, clean and load the landed files, refresh the star schema and run the reports"""
    return run_from_files(
        warehouse, landing, batch_id, replace(FILE_LOAD_OPTIONS, **options)
    )


def _cmd_stage(warehouse, landing, load_date):
    """reload the staging table from the landed files"""
    return stage_files(warehouse, landing, load_date=load_date)


def _cmd_transform(warehouse, **options):
    """clean the staged rows and split them into sales, returns and rejected lines"""
    return transform(warehouse, **options)


def _cmd_normalise(warehouse):
    """load the clean table into customers, products, orders and order items"""
    return normalise(warehouse)


def _cmd_star(warehouse):
    """rebuild the star schema and run the reports"""
    return rebuild_and_report(warehouse)


def _cmd_migrate(warehouse, **options):
    """load the staging table into an empty warehouse, with orders partitioned by date range"""
    return migrate(warehouse, **options)


def _cmd_reload_archive(warehouse, landing, **options):
    """overwrite the range-partitioned orders and items with sales from archived ledgers"""
    return reload_archive(warehouse, landing, **options)


def _cmd_store_by_range(warehouse, ranges):
    """convert a warehouse from one order per invoice to orders partitioned by date range"""
    return store_by_range(warehouse, ranges)


def _cmd_roll(warehouse, ranges, retire):
    """add date-range partitions, load their pending orders and retire old partitions"""
    return roll_ranges(warehouse, ranges, retire)


def _cmd_backfill(warehouse, lines, **options):
    """backfill daily deliveries, with the same result as loading them one day at a time"""
    deliveries_df = STAGED.admit(warehouse.spark.read.parquet(lines))
    return load_deliveries(warehouse, deliveries_df, LoadOptions(**options))


def _cmd_uploads(warehouse, lines, batch_id):
    """load manual uploads, accepting or rejecting each one in full"""
    return load_uploads(
        warehouse, UPLOADS.admit(warehouse.spark.read.parquet(lines)), batch_id
    )


def _cmd_withdraw(warehouse, batch_id):
    """roll back a batch, as if it had never been loaded"""
    return roll_back_batch(warehouse, batch_id)


def _cmd_follow(warehouse, landing, **options):
    """load the CSV files that have landed since this command last ran"""
    return ingest_landed_files(warehouse, landing, LoadOptions(**options))


def _cmd_stream(warehouse, stream, lines, **options):
    """process the deliveries that have arrived since this stream last ran"""
    return _STREAMS[stream](
        warehouse, read_deliveries(warehouse.spark, lines), **options
    )


def _cmd_forward(warehouse, kind, lines, folder):
    """stream new lines to a folder, either routed by destination or deduplicated"""
    deliveries_df = read_deliveries(warehouse.spark, lines)
    return _FORWARDERS[kind](deliveries_df, folder, checkpoint=f"{folder}/_checkpoint")


def _cmd_report(warehouse, report):
    """show one of the standard reports"""
    return STANDARD_REPORTS[report](warehouse)


def _cmd_sql(warehouse, statement, param):
    """run SQL over the warehouse's tables"""
    return run_sql(warehouse, statement, dict(param))


def _cmd_export(warehouse, table, folder):
    """write a table as CSV files"""
    return export_csv(warehouse.read(_TABLES[table]), folder)


def _cmd_query(warehouse, query):
    """run a named audit, report or model, or dry-run a job without changing the warehouse"""
    return _QUERIES[query](warehouse.spark, warehouse.root)


def _cmd_publish(warehouse, table, connection, name, mode, plain):
    """write a table to a relational database"""
    df = warehouse.read(_TABLES[table])
    sliced_df = with_read_slice(df, _TABLES[table].key or df.columns)
    return _DATABASE_WRITERS[mode](
        _load_database_connection(connection), name, df if plain else sliced_df
    )


def _cmd_import(warehouse, table, connection, name, split_by):
    """overwrite a warehouse table with a table from a relational database"""
    df = _load_database_connection(connection).read(warehouse.spark, name, split_by)
    return warehouse.replace(_TABLES[table], _TABLES[table].admit(df))


def _cmd_lay_out(warehouse):
    """refresh the lookup-optimised copies of orders, items and products"""
    return layouts.build_lookup_layouts(warehouse)


def _cmd_customer(warehouse, customerid):
    """look up a customer's orders with their lines"""
    return layouts.get_customer_order_lines(warehouse, customerid)


def _cmd_period(warehouse, start, end):
    """look up the orders in a date range"""
    return layouts.get_period_orders_from_customer_layout(
        warehouse, DateRange("period", start, end)
    )


def _product(warehouse, stockcode):
    """look up a product"""
    return layouts.get_product_by_code(warehouse, stockcode)


def _cmd_items(warehouse, invoiceno, stockcode):
    """look up order items by invoice and product"""
    return layouts.get_invoice_product_items(warehouse, invoiceno, stockcode)


def _cmd_invoice_totals(warehouse):
    """compute invoice totals from the bucketed tables"""
    return layouts.compute_invoice_totals(warehouse)


def _cmd_compact(warehouse, table):
    """compact the small files that appends have left in a table"""
    return layouts.compact(warehouse, _TABLES[table])


def _cmd_superseded(warehouse):
    """list the folders of superseded table versions, which are safe to expire"""
    all_versions = (warehouse.versions(table) for table in ALL_TABLES)
    return "\n".join(
        folder for versions in all_versions for folder in versions.superseded()
    )


_COMMANDS: dict[str, tuple[Callable, list[str]]] = {
    "run": (_cmd_run, ["landing", "--batch-id", *_LOAD_OPTIONS]),
    "stage": (_cmd_stage, ["landing", "--load-date"]),
    "transform": (_cmd_transform, ["--strict", "--date-forms"]),
    "normalise": (_cmd_normalise, []),
    "star": (_cmd_star, []),
    "migrate": (_cmd_migrate, ["--strict", "--date-forms"]),
    "reload-archive": (
        _cmd_reload_archive,
        ["landing", "--strict", "--date-forms", "--output"],
    ),
    "store-by-range": (_cmd_store_by_range, ["--open"]),
    "roll": (_cmd_roll, ["--open", "--retire"]),
    "backfill": (_cmd_backfill, ["lines", *_LOAD_OPTIONS, "--output"]),
    "uploads": (_cmd_uploads, ["lines", "--batch-id", "--output"]),
    "withdraw": (_cmd_withdraw, ["batch_id", "--output"]),
    "follow": (_cmd_follow, ["landing", *_LOAD_OPTIONS]),
    "stream": (_cmd_stream, ["stream", "lines", "--date-forms"]),
    "forward": (_cmd_forward, ["kind", "lines", "folder", "--output"]),
    "report": (_cmd_report, ["report", "--output"]),
    "sql": (_cmd_sql, ["statement", "--param", "--output"]),
    "export": (_cmd_export, ["table", "folder"]),
    "query": (_cmd_query, ["query", "--output"]),
    "publish": (_cmd_publish, ["table", "connection", "name", "--mode", "--plain"]),
    "import": (_cmd_import, ["table", "connection", "name", "--split-by"]),
    "lay-out": (_cmd_lay_out, []),
    "customer": (_cmd_customer, ["customerid", "--output"]),
    "period": (_cmd_period, ["start", "end", "--output"]),
    "product": (_product, ["stockcode", "--output"]),
    "items": (_cmd_items, ["invoiceno", "stockcode", "--output"]),
    "invoice-totals": (_cmd_invoice_totals, ["--output"]),
    "compact": (_cmd_compact, ["table"]),
    "superseded": (_cmd_superseded, []),
}


def _load_database_connection(connection: Path) -> Database:
    """Read JDBC settings from a file to keep credentials out of process lists and shell history."""
    options = json.loads(connection.read_text())
    return Database(options.pop("url"), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A sales warehouse on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    parser.add_argument(
        "--prefix", default="", help="prefix of its namespaces in the catalog"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if the job rejected its input."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    handler, _ = _COMMANDS[options.pop("command")]
    show_limit = options.pop("show")
    output_path = options.pop("output", None)
    warehouse = Warehouse(
        build_session(), options.pop("warehouse"), options.pop("prefix")
    )
    try:
        result = handler(warehouse, **options)
    except IntegrityError as error:
        print(error, file=sys.stderr)
        return 1
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(show_limit, truncate=False)
    elif is_dataclass(result):
        pprint(result, width=100)
        return int(getattr(result, "status", None) == "failed")
    else:
        print("done" if result is None else result)
    return 0
