"""Customer analytics: RFM (recency, frequency, monetary) scoring and cohort retention."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import safe_divide, round_to_cents
from tillhouse.functions.dates import month_start
from tillhouse.operators.running import with_running_aggregates, sum_before
from tillhouse.runtime import materialise_with_metrics
from tillhouse.tables import MONEY

SCORE_LEVELS = 5
# A block of this width holds at most 100,000 distinct amounts at cent precision.
_VALUE_BLOCK_SIZE = 1000


def compute_rfm_metrics(order_facts: DataFrame) -> DataFrame:
    """Compute and materialise ``recency_days``, ``frequency`` and ``monetary`` for each buyer.

    Recency is measured from the latest order date across all customers.
    """
    per_customer, metrics = materialise_with_metrics(
        order_facts.dropna(subset=["customerid", "date_id"])
        .groupBy("customerid")
        .agg(
            F.unix_date(F.max("date_id")).alias("last_day"),
            F.count("*").alias("frequency"),
            round_to_cents(F.zeroifnull(F.sum("revenue"))).alias("monetary"),
        ),
        day=F.max("last_day"),
    )
    recency_days = (F.lit(metrics["day"]).cast("int") - F.col("last_day")).alias(
        "recency_days"
    )
    return per_customer.select("customerid", recency_days, "frequency", "monetary")


def compute_rfm_scores(order_facts: DataFrame) -> DataFrame:
    """Return the RFM metrics, each scored from 1 to 5 by the fraction of customers ranked lower.

    To avoid skew, customers are never sorted or joined on a value that many of them share. Exact
    score thresholds are derived from a histogram, and each customer is compared against them.
    """
    customers = compute_rfm_metrics(order_facts)
    # Cast the metrics to a common type and negate recency so that higher is always better.
    measures = {
        "r_score": (-F.col("recency_days")).cast(MONEY),
        "f_score": F.col("frequency").cast(MONEY),
        "m_score": F.col("monetary"),
    }
    thresholds = _compute_score_thresholds(
        customers.withColumns(measures).select(*measures)
    )

    def compute_score(measure: str) -> Column:
        qualifying_scores = (
            F.when(measures[measure] >= threshold.merit, threshold.score)
            for threshold in thresholds
            if threshold.measure == measure
        )
        return F.array_max(F.array(F.lit(1), *qualifying_scores))

    return customers.withColumns(
        {measure: compute_score(measure) for measure in measures}
    )


def _compute_score_thresholds(measures: DataFrame) -> list[Row]:
    """Return the minimum value (``merit``) for each score of each input column (``measure``)."""
    histogram = measures.unpivot([], measures.columns, "measure", "merit").groupBy(
        "measure", "merit"
    )
    ranked = with_running_aggregates(
        histogram.count(),
        {"worse": sum_before(F.col("count"))},
        keys=["measure"],
        order=["merit"],
        blocks=[F.floor(F.col("merit").cast("double") / _VALUE_BLOCK_SIZE)],
    )
    score = F.expr(
        f"int(1 + {SCORE_LEVELS} * worse DIV {max(measures.count(), 1)})"
    ).alias("score")
    return ranked.groupBy("measure", score).agg(F.min("merit").alias("merit")).collect()


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first order."""
    active_months = (
        orders.dropna(subset=["customerid", "invoicedate"])
        .groupBy("customerid", month_start("invoicedate").alias("month"))
        .agg(F.count("*").alias("orders"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customerid"))
        )
    )
    year_diff, month_diff = (
        part("month") - part("cohort_month") for part in (F.year, F.month)
    )
    activity = active_months.groupBy(
        "cohort_month", (12 * year_diff + month_diff).alias("months_since")
    ).agg(F.count("*").alias("active_customers"), F.sum("orders").alias("order_count"))
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "order_count",
        safe_divide("active_customers", cohort_size).alias("retention"),
    )
