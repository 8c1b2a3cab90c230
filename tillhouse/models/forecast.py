"""Daily revenue forecasting by country, using per-weekday intercepts and a shared linear trend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.runtime import materialise_with_metrics

DAYS_PER_WEEK = 7
# Each weekday needs two observations to separate the trend from the weekday intercepts.
MIN_SPAN_DAYS = 2 * DAYS_PER_WEEK


def forecast_revenue(
    order_facts_df: DataFrame, customers_df: DataFrame, weeks: int = 4
) -> DataFrame:
    """Forecast daily revenue per country for ``weeks`` weeks after the last sale.

    The least-squares fit has a closed form that needs two sums per country and weekday. Days with
    no revenue add nothing to those sums, so they count as zero without gap filling.
    """
    daily_df, date_range = materialise_with_metrics(
        order_facts_df.dropna(subset="date_id")
        .join(customers_df, "customerid")
        .groupBy("country", F.unix_date("date_id").alias("day"))
        .agg(F.zeroifnull(F.sum("revenue")).cast("double").alias("revenue")),
        first=F.zeroifnull(F.min("day")),
        last=F.zeroifnull(F.max("day")),
    )
    first_day = date_range["first"]
    last_day = date_range["last"]

    # Key each weekday by its last date in the range. Its dates are symmetric around ``mean_day``.
    weekday = F.lit(last_day) - F.pmod(F.lit(last_day) - F.col("day"), DAYS_PER_WEEK)
    occurrences = F.floor((F.col("weekday") - first_day) / DAYS_PER_WEEK) + 1
    mean_day = F.col("weekday") - (occurrences - 1) * DAYS_PER_WEEK / 2
    day_sum_of_squares = DAYS_PER_WEEK**2 * (occurrences**3 - occurrences) / 12

    last_week = F.explode(
        F.sequence(F.lit(last_day - DAYS_PER_WEEK + 1), F.lit(last_day))
    ).alias("day")
    weekday_spine_df = (
        daily_df.select("country").distinct().select("country", last_week, F.lit(0.0))
    )
    weekday_stats_df = (
        daily_df.union(weekday_spine_df)
        .where(F.lit(last_day - first_day + 1 >= MIN_SPAN_DAYS))
        .withColumn("weekday", weekday)
        .groupBy("country", "weekday")
        .agg(
            (F.sum("revenue") / occurrences).alias("mean"),
            F.sum((F.col("day") - mean_day) * F.col("revenue")).alias("covariation"),
        )
    )
    country_window = Window.partitionBy("country")
    slope = F.sum("covariation").over(country_window) / F.sum(day_sum_of_squares).over(
        country_window
    )
    forecast_days = F.sequence(
        F.col("weekday") + DAYS_PER_WEEK,
        F.col("weekday") + weeks * DAYS_PER_WEEK,
        F.lit(DAYS_PER_WEEK),
    )
    return (
        weekday_stats_df.withColumn("slope", slope)
        .withColumn("day", F.explode(forecast_days))
        .select(
            "country",
            F.date_from_unix_date("day").alias("date_id"),
            (F.col("mean") + F.col("slope") * (F.col("day") - mean_day)).alias(
                "forecast"
            ),
        )
    )
