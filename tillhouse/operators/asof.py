"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import hour_bucket
from tillhouse.operators.running import with_running_aggregates, max_before
from tillhouse.operators.skew import prepare_join_side
from tillhouse.runtime import materialise, union_all


def join_as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
) -> DataFrame:
    """Add a ``match`` struct to ``left_df`` with the ``time`` and ``values`` of its as-of match.

    The match is the ``right_df`` row with the same ``keys`` and the latest ``time`` at or before
    the left row's. Ties are broken by the greatest ``values``. Null keys and times never match.

    Both sides are unioned into one timeline per key, and the latest right row is forward-filled
    in hourly blocks. This avoids a range join and spreads a hot key across many tasks.
    """
    join_keys = [*keys, time]
    left_keys_df = left_df.select(*join_keys).dropna()
    candidates_df = (
        right_df.dropna(subset=join_keys)
        .join(
            prepare_join_side(left_keys_df.select(*keys).distinct()),
            list(keys),
            "left_semi",
        )
        .select(*join_keys, F.struct(time, *values).alias("match"))
    )
    timeline_df = materialise(
        union_all([candidates_df, left_keys_df])
        .groupBy(*join_keys)
        .agg(F.max("match").alias("match"))
    )
    filled_df = with_running_aggregates(
        timeline_df,
        {"earlier": max_before(F.col("match"))},
        keys=keys,
        order=[time],
        blocks=[hour_bucket(time)],
    )
    matches_df = filled_df.select(
        *join_keys, F.coalesce("match", "earlier").alias("match")
    )
    return left_df.join(matches_df, join_keys, "left")
