"""Named date ranges used to partition orders."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateRange:
    """A half-open interval ``[start, end)`` of timezone-naive timestamps."""

    name: str
    start: datetime
    end: datetime

    def __post_init__(self):
        if not self.name or self.start > self.end:
            raise ValueError(
                f"A range needs a name and can't end before it starts: {self}"
            )

    def contains(self, column: str) -> Column:
        start, end = (
            F.lit(bound.isoformat()).cast("timestamp_ntz")
            for bound in (self.start, self.end)
        )
        return (F.col(column) >= start) & (F.col(column) < end)

    def overlaps(self, other: "DateRange") -> bool:
        return self.start < other.end and other.start < self.end


# The default ranges: the first month of trading and the two halves of the following year.
ORDER_RANGES = (
    DateRange("orders_2010_12", datetime(2010, 12, 1), datetime(2011, 1, 1)),
    DateRange("orders_2011_h1", datetime(2011, 1, 1), datetime(2011, 7, 1)),
    DateRange("orders_2011_h2", datetime(2011, 7, 1), datetime(2012, 1, 1)),
)


def validate_no_overlaps(ranges: Sequence[DateRange]) -> None:
    """Raise ``ValueError`` if any two ranges overlap."""
    for earlier, later in pairwise(sorted(ranges, key=lambda r: (r.start, r.end))):
        if earlier.end > later.start:
            raise ValueError(f"Ranges {earlier.name} and {later.name} overlap")


def range_name(column: str, ranges: Sequence[DateRange]) -> Column:
    """Return the name of the range containing the timestamp in ``column``, or null if none does."""
    validate_no_overlaps(ranges)
    names = (
        F.when(date_range.contains(column), date_range.name) for date_range in ranges
    )
    return F.coalesce(*names, F.lit(None).cast("string"))
