"""Test that pre-load audits shuffle only the rows that can affect their results."""

import pytest

from tests.support.compare import (
    NO_BROADCAST_CONF,
    rows,
    override_spark_conf,
    count_shuffled_rows,
)
from tests.support.samples import create_table_df, staged_lines
from tillhouse.plans.load_risks import find_resent_invoices
from tillhouse.tables import ORDER_ITEMS


@pytest.mark.parametrize("others", [0, 500])
def test_only_resent_invoice_lines_are_compared(spark, others):
    # Interleave the unmatched invoice numbers so that a range filter cannot exclude them.
    incoming = ["5000"] * 2 + [str(1000 + 2 * i) for i in range(others)]
    existing = ["5000"] + [str(1001 + 2 * i) for i in range(others)]
    staged = staged_lines(spark, *({"invoiceno": invoice} for invoice in incoming))
    items = create_table_df(
        spark,
        ORDER_ITEMS,
        [(key, invoice, "A", 1) for key, invoice in enumerate(existing)],
    )
    with override_spark_conf(spark, NO_BROADCAST_CONF):
        resent = find_resent_invoices(staged, items)
        assert 0 < count_shuffled_rows(resent) <= 10
        assert [row[0] for row in rows(resent)] == ["5000"]
        assert rows(resent.select("repeated_lines")) == [(1,)]
