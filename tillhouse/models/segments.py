"""Customer segmentation using k-means on recency, frequency and monetary (RFM) metrics."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def segment_customers(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 1, max_iterations: int = 100
) -> DataFrame:
    """Add a zero-based ``segment`` column to the output of ``plans.customers.compute_rfm_metrics``.

    The metrics are heavy-tailed and have different units, so they are log-transformed and
    standardised before clustering. Logs a warning if k-means reaches ``max_iterations``.
    """
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    row_count, *stats = rfm_df.agg(
        F.count("*"),
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    if not row_count:
        return rfm_df.withColumn("segment", F.lit(0))

    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=_TOLERANCE,
        maxIter=max_iterations,
        predictionCol="segment",
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= max_iterations:
        log.warning(
            "The segments may not have settled after %d iterations", max_iterations
        )
    return model.transform(features_df).drop("features")
