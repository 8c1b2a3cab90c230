"""Weighted allocation: capped fractional shares and integer seat apportionment.

Both operate on one row per party, never per document or per seat.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate_capped_shares(
    parties: DataFrame, output_col: str, *, amount: str, weight: str, cap: str
) -> DataFrame:
    """Add each party's share of ``amount`` by ``weight``, redistributing any excess over ``cap``.

    This is water-filling: parties reach their caps in order of cap-to-weight ratio. Assuming that
    all parties before a given one are capped yields a lower bound on the allocation per unit of
    weight. The largest bound is exact, so no iteration is needed. A party without a positive
    weight gets zero.
    """
    has_positive_weight = F.col(weight) > 0
    effective_weight = F.when(has_positive_weight, F.col(weight)).otherwise(0.0)
    effective_cap = F.when(has_positive_weight, F.col(cap)).otherwise(0.0)
    global_window = Window.partitionBy()
    preceding_window = global_window.orderBy(
        F.try_divide(effective_cap, effective_weight), effective_cap
    ).rowsBetween(Window.unboundedPreceding, -1)
    lower_bound = F.try_divide(
        F.col(amount) - F.zeroifnull(F.sum(effective_cap).over(preceding_window)),
        F.sum(effective_weight).over(global_window)
        - F.zeroifnull(F.sum(effective_weight).over(preceding_window)),
    )
    share = F.least(
        effective_cap, F.max(output_col).over(global_window) * effective_weight
    )
    return parties.withColumn(output_col, lower_bound).withColumn(output_col, share)


def allocate_sainte_lague(
    parties: DataFrame,
    output_col: str,
    *,
    party: str,
    votes: str,
    house: str,
    within: Sequence[str] = ()
) -> DataFrame:
    """Add each party's seat count, allocating ``house`` seats by the Sainte-Laguë method.

    Seats go to the highest quotients votes / 1, 3, 5, ..., independently for each ``within`` group.
    Ties are broken by ascending ``party``, nulls last. A party without votes gets no seats.

    Each party's seat count is its rounded share of a common total, which differs from ``house`` by
    at most half a seat per party. This determines all but a few seats, and only those are ranked.
    """
    group_window = Window.partitionBy(*within)
    vote_share = F.zeroifnull(F.try_divide(votes, F.sum(votes).over(group_window)))
    margin = F.count("*").over(group_window) / 2
    seat_bounds = parties.withColumns(
        {
            "_sure": F.greatest(
                F.floor(vote_share * (F.col(house) - margin) - 0.5), F.lit(0)
            ),
            "_most": F.ceil(vote_share * (F.col(house) + margin)),
        }
    ).withColumn("_open", F.col(house) - F.sum("_sure").over(group_window))
    candidate_seats = seat_bounds.withColumn(
        "_held", F.explode(F.sequence("_sure", "_most"))
    )
    quotient = F.col(votes) / (2 * F.col("_held") + 1)
    rank = F.row_number().over(
        group_window.orderBy(quotient.desc(), F.asc_nulls_last(party), "_held")
    )
    return (
        candidate_seats.withColumn(
            "_won", (rank <= F.col("_open")) & (F.col(votes) > 0)
        )
        .groupBy(*parties.columns)
        .agg((F.max("_sure") + F.count_if("_won")).alias(output_col))
    )
