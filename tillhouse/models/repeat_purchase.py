"""How likely each customer is to order again within a quarter."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_of
from tillhouse.runtime import materialise_with_metrics

HORIZON_MONTHS = 3
FEATURES = ("recency_days", "recent_orders", "order_count", "tenure_days")
_REGULARISATION = 0.02
_TOLERANCE = 1e-4


def predict_reorders(orders: DataFrame, as_of: date) -> DataFrame:
    """For each customer with an order before ``as_of``, the ``probability`` of another one soon.

    A logistic regression learns the same question as it stood one horizon earlier, whose answer is
    known by ``as_of``. Later orders only fill in ``reordered``, against which to judge the model.
    """
    is_training = F.col("cutoff") < F.lit(as_of)
    rate = F.avg(F.when(is_training, F.col("reordered").cast("double")))
    histories, training = materialise_with_metrics(
        _build_customer_features(orders, as_of), rate=rate
    )
    if training["rate"] in (None, 0, 1):
        # With only one outcome to learn from, or none, there is nothing to tell customers apart by.
        probability = F.lit(0.5 if training["rate"] is None else training["rate"])
    else:
        probability = _fit_logistic_regression(histories.where(is_training))
    return histories.where(~is_training).select(
        "customerid",
        "order_count",
        "recency_days",
        "reordered",
        probability.alias("probability"),
    )


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit the regression and return it as an expression, which scores inside generated code."""
    features = [F.log1p(name) for name in FEATURES]
    examples = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("reordered").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARISATION, tol=_TOLERANCE).fit(examples)
    weighted = (
        value * float(weight) for value, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(weighted, F.lit(model.intercept))))


def _build_customer_features(orders: DataFrame, as_of: date) -> DataFrame:
    """Each customer's features and outcome as they stood at both cutoffs, from one scan."""
    day = date_of("invoicedate")
    cutoff = F.col("cutoff")
    cutoffs = F.array(F.add_months(F.lit(as_of), -HORIZON_MONTHS), F.lit(as_of))
    earlier_day = F.when(day < cutoff, day)
    return (
        orders.dropna(subset=["customerid", "invoicedate"])
        .withColumn("cutoff", F.explode(cutoffs))
        .where(day < F.add_months(cutoff, HORIZON_MONTHS))
        .groupBy("customerid", "cutoff")
        .agg(
            F.count(earlier_day).alias("order_count"),
            F.count_if(earlier_day >= F.add_months(cutoff, -HORIZON_MONTHS)).alias(
                "recent_orders"
            ),
            F.datediff(cutoff, F.max(earlier_day)).alias("recency_days"),
            F.datediff(cutoff, F.min(earlier_day)).alias("tenure_days"),
            F.bool_or(day >= cutoff).alias("reordered"),
        )
        .where("order_count > 0")
    )
