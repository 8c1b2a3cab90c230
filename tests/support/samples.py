"""Hand-written synthetic test data whose expected results can be verified manually."""

from datetime import date, datetime

from tests.support.files import HEADER
from tests.support.snapshots import to_arrow_table
from tillhouse.tables import CLEAN, STAGED

LEDGER_CSV = f"""{HEADER}
536365,85123A,HEART HOLDER,6,2010-12-01 08:26:00,2.55,17850.0,United Kingdom
536365,85123A,HEART HOLDER,6,2010-12-01 08:26:00,2.55,17850.0,United Kingdom
536365,20001,"7"" FRAME, RED",2,2010-12-01 08:26:00,3.39,17850.0,United Kingdom
600001,20001,,3,2010-12-02 10:00:00,3.39,,United Kingdom
C600002,20001,FRAME,-1,2010-12-03 11:00:00,3.39,,France
C600003,85123A,HEART HOLDER,-2,2010-12-06 09:00:00,2.55,17850.0,United Kingdom
600004,20002,MUG,0,2011-01-01 00:00:00,1.25,12001.0,France
600004,20002,MUG,4,2011-01-01 00:00:00,0.0,12001.0,France
600004,20002,MUG,4,2011-01-01 00:00:00,1.25,12001.0,France
600005,20003,MUG,1,2011-06-30 23:59:00,0.125,12002.0,Germany
600005,85123A,CREAM HEART HOLDER,10,2011-07-01 00:00:00,2.95,12002.0,Germany
600006,20004,,5,2011-12-09 12:50:00,2.0,12001.0,Belgium
C600007,20002,MUG,-1,2011-12-09 13:00:00,0.0,12001.0,Belgium
"""

SALE = {
    "load_date": date(2011, 3, 2),
    "invoiceno": "100",
    "stockcode": "A",
    "description": "MUG",
    "quantity": 1,
    "invoicedate": "2011-03-01 10:00:00",
    "unitprice": 2.0,
    "customerid": 7,
    "country": "Aland",
}


def create_table_df(spark, table, rows):
    """Create a DataFrame from tuples using the table's schema."""
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def staged_lines(spark, *overrides):
    """Create a staged DataFrame with one row per dict of overrides to the default ``SALE``."""
    lines = (
        {"src_ord": index, **SALE, **override}
        for index, override in enumerate(overrides)
    )
    return create_table_df(
        spark, STAGED, [[line[name] for name in STAGED.columns] for line in lines]
    )


def clean_lines(spark, *overrides):
    """Like ``staged_lines``, but for the clean table. Transaction IDs start at 1."""
    sale = SALE | {"invoicedate": datetime(2011, 3, 1, 10)}
    lines = (
        {"transaction_id": key, **sale, **override}
        for key, override in enumerate(overrides, 1)
    )
    return create_table_df(
        spark, CLEAN, [[line[name] for name in CLEAN.columns] for line in lines]
    )
