"""Temporary tables that persist intermediate results so they survive executor loss."""

from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillhouse import folders
from tillhouse.runtime import override_conf, materialise, get_shared_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ExitStack):
    """Context manager for temporary Parquet tables in the shared directory, deleted on exit.

    Storing an aggregate before a join also helps with skew: only then does each side of the join
    get its own shuffle, which lets adaptive query execution (AQE) split skewed partitions.
    """

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a temporary table, valid only inside the ``with`` block."""
        spark = df.sparkSession
        temp_dir = self.enter_context(
            folders.temporary_dir(spark, get_shared_dir(spark))
        )
        with _enable_shuffle_cleanup(spark):
            df.write.parquet(temp_dir, mode="append")
        return spark.read.schema(df.schema).parquet(temp_dir)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a checkpoint that remains valid after the ``with`` block exits."""
        return materialise(self.store(df))


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete shuffle files when a write finishes, not at the next garbage collection."""
    return override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")
