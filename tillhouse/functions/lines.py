"""Column expressions for routing, validating and ordering invoice lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.tables import TEXT_LIMITS


def destination() -> Column:
    """Classify a line as ``rejected``, ``returns``, ``clean`` or ``dropped``.

    NaN must be converted to null first, because Spark treats NaN as greater than zero.
    """
    return F.expr("""CASE WHEN customerid IS NULL THEN 'rejected'
                WHEN quantity < 0 THEN 'returns'
                WHEN quantity > 0 AND unitprice > 0 THEN 'clean'
                ELSE 'dropped' END""")


def has_destination(*destinations: str) -> Column:
    """Check whether a routed line's ``destination`` is one of ``destinations``."""
    return F.col("destination").isin(*destinations)


def has_overlong_text(*columns: str) -> Column:
    """Check whether any of ``columns`` exceeds its length limit (default: all with a limit)."""
    conditions = (
        f"length({name}) > {TEXT_LIMITS[name]}" for name in columns or TEXT_LIMITS
    )
    return F.expr(" OR ".join(conditions))


def load_failure_reason() -> Column:
    """Return why the normalised tables reject a sale: ``null_invoice``, ``too_long`` or null."""
    return F.when(F.isnull("invoiceno"), "null_invoice").when(
        has_overlong_text(), "too_long"
    )


def recency(tiebreaker: str = "transaction_id") -> Column:
    """Return a sort key that is highest for the latest sale. Null dates sort highest of all."""
    return F.struct(F.isnull("invoicedate").alias("undated"), "invoicedate", tiebreaker)
