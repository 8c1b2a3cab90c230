"""Run named reports and ad hoc SQL against the warehouse."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillhouse.plans import reports
from tillhouse.plans.star import aggregate_by_country_invoice, aggregate_by_product
from tillhouse.runtime import map_in_parallel, materialise_with_count
from tillhouse.tables import ALL_TABLES, DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, Table
from tillhouse.warehouse import TableStore

log = logging.getLogger(__name__)

Report = Callable[[TableStore], DataFrame]


def _top_countries(star: TableStore) -> DataFrame:
    facts, customers = star.read_all(FACT_SALES, DIM_CUSTOMER)
    return reports.top_countries(aggregate_by_country_invoice(facts, customers))


def _top_products(star: TableStore) -> DataFrame:
    return reports.top_products(
        aggregate_by_product(*star.read_all(FACT_SALES, DIM_PRODUCT))
    )


def _monthly_trend(star: TableStore) -> DataFrame:
    return reports.monthly_trend(star.read(FACT_SALES))


STANDARD_REPORTS: Mapping[str, Report] = {
    "top_countries_by_revenue": _top_countries,
    "top_products_by_revenue": _top_products,
    "monthly_revenue_trend": _monthly_trend,
}


@dataclass(frozen=True)
class ReportOutcome:
    """Result of a report: materialised ``rows`` if ``status`` is ``success``, else an ``error``."""

    status: str
    row_count: int = 0
    error: str | None = None
    rows: DataFrame | None = field(default=None, repr=False)

    def delivered(self) -> DataFrame:
        """Return the report's rows, or raise ``RuntimeError`` if it failed."""
        if self.rows is None:
            raise RuntimeError(f"The report failed: {self.error}")
        return self.rows


def run_reports(
    store: TableStore,
    reports_by_name: Mapping[str, Report] = STANDARD_REPORTS,
    *,
    together: bool = False,
) -> dict[str, ReportOutcome]:
    """Run the reports sequentially, or in parallel if ``together`` is set.

    A failed report has a row count of zero and doesn't stop the others.
    """
    if together:
        return map_in_parallel(
            store.spark,
            lambda name: _run(store, name, reports_by_name[name]),
            reports_by_name,
        )
    return {name: _run(store, name, report) for name, report in reports_by_name.items()}


def _run(store: TableStore, name: str, report: Report) -> ReportOutcome:
    try:
        df, row_count = materialise_with_count(report(store))
    except Exception as error:
        log.error("Report %s failed: %s", name, error)
        return ReportOutcome("failed", error=f"{type(error).__name__}: {error}")
    log.info("Report %s has %d rows", name, row_count)
    return ReportOutcome("success", row_count, rows=df)


def run_sql(
    store: TableStore,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    tables: Iterable[Table] = ALL_TABLES,
) -> DataFrame:
    """Run SQL with ``:name`` parameters, which are bound as values and never interpolated.

    Any ``tables`` that exist in the store are registered as temp views, such as ``oltp_orders`` and
    ``fact_sales``. Warehouse tables are also available by catalog name, such as ``oltp.orders``.
    """
    for table in tables:
        if store.holds(table):
            store.read(table).createOrReplaceTempView(table.flat_name)
    return store.spark.sql(statement, args=dict(parameters or {}))
