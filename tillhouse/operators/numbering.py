"""Bitmap-based row numbering and duplicate detection on a bigint column, without sorting the rows.

The column's values are packed into a bitmap, 64 per word. A row's number is the count of set bits
in all preceding words plus those below its own bit, so only the words need a running total. Source
positions and line keys form consecutive runs, so the bitmap has up to 64 times fewer rows than the
table.

For lookups, non-empty words are packed into pages of up to 64. Each word then takes 10 bytes
instead of the roughly 100 bytes of a hash table entry.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.running import with_running_aggregates, sum_before
from tillhouse.runtime import materialise, materialise_with_metrics

# Broadcast size limit in 64-bit words: 50 MB as a hash table, indexing up to 250 million rows.
MAX_BROADCAST_WORDS = 6_250_000
_BYTES_PER_WORD, _BYTES_PER_PAGE = 10, 128


class RowIndex:
    """A bitmap index on ``order`` for each non-null value of ``keys``, built eagerly in one pass.

    Indexes the rows that match the ``only`` predicate, or all rows by default. If ``sections``
    columns are given, such as a file name, rows are ordered by those first, and ``order`` only
    needs to be unique within a section.

    The same pass counts the rows that match each of the named ``conditions``, indexed or not. The
    counts are columns of ``words``, and their sums are in ``totals``.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: str,
        keys: Sequence[str] = (),
        *,
        sections: Sequence[str] = (),
        only: Column | None = None,
        conditions: Mapping[str, Column] | None = None,
    ):
        self._order = order
        self._keys = list(keys)
        self._sections = list(sections)
        self._only = F.lit(True) if only is None else only
        conditions = conditions or {}
        count_aggs = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        labels = (F.col(name).cast("string") for name in (*keys, *sections))
        self.words, self.totals = materialise_with_metrics(
            _build_bitmap(rows, order, [*keys, *sections], self._only, count_aggs),
            _words=F.count("*"),
            _pages=F.approx_count_distinct(
                F.xxhash64(*keys, *sections, F.shiftright("_word", 6))
            ),
            _label_bytes=F.zeroifnull(F.max(F.octet_length(F.concat_ws("", *labels)))),
            _flawed=F.count_if("_flawed"),
            **{name: F.zeroifnull(F.sum(name)) for name in conditions},
        )

    def number(
        self,
        rows: DataFrame,
        output_col: str,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> DataFrame:
        """Return the indexed ``rows`` with a zero-based row number per key in ``output_col``.

        Raises ``ValueError`` if the order column has nulls or duplicates. The result is a lazy join
        with the bitmap, so downstream filters are pushed below the join without changing the row
        numbers. A small bitmap is broadcast to avoid a shuffle; otherwise rows are shuffled once.
        """
        order = self._order
        page_keys = [*self._sections, "_page"]
        metrics = self.totals
        if metrics["_flawed"]:
            raise ValueError(
                f"Rows can't be numbered by {order}, which has nulls or repeats"
            )

        pages_df = _pages(self.words, [*self._keys, *self._sections])
        running_aggs = {"_earlier": sum_before(F.col("_rows"))}
        page_bytes = _BYTES_PER_PAGE + 2 * metrics["_label_bytes"]
        estimated_bytes = (
            metrics["_words"] * _BYTES_PER_WORD + metrics["_pages"] * page_bytes
        )
        if estimated_bytes <= 8 * max_broadcast_words:
            index_df = F.broadcast(
                with_running_aggregates(
                    pages_df, running_aggs, keys=self._keys, order=page_keys, blocks=[]
                )
            )
        else:
            # Page numbers are unique 52-bit values, so no window partition exceeds 2**20 rows.
            coarse_block = F.shiftright("_page", 32)
            fine_block = F.shiftright("_page", 12)
            blocks = [*map(F.col, self._sections), coarse_block, fine_block]
            index_df = materialise(
                with_running_aggregates(
                    pages_df,
                    running_aggs,
                    keys=self._keys,
                    order=page_keys,
                    blocks=blocks,
                )
            ).hint("shuffle_hash")
        slot_sql = _count_bits_below_sql("_used", f"shiftright(`{order}`, 6)")
        bit_rank_sql = _count_bits_below_sql(f"get(_bits, {slot_sql})", f"`{order}`")
        row_number = F.expr(f"_earlier + get(_in_page, {slot_sql}) + {bit_rank_sql}")
        filtered_df = rows.where(self._only).withColumn(
            "_page", F.shiftright(order, 12)
        )
        return filtered_df.join(index_df, [*self._keys, *page_keys]).select(
            *rows.columns, row_number.alias(output_col)
        )


def find_invalid_bitmap_words(rows: DataFrame, column: str) -> DataFrame:
    """Empty unless a bigint column has nulls or repeats. Only its bitmap is shuffled."""
    return _build_bitmap(rows, column, [], F.lit(True), []).where("_flawed")


def _build_bitmap(
    rows: DataFrame,
    column: str,
    keys: Sequence[str],
    only: Column,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate ``_bits`` per ``_word``, marking words with more rows than bits as ``_flawed``."""
    bits = F.zeroifnull(
        F.bit_or(F.when(only, F.expr(f"shiftleft(1L, int(`{column}` & 63))")))
    )
    return rows.groupBy(*keys, F.shiftright(column, 6).alias("_word")).agg(
        bits.alias("_bits"),
        (F.count_if(only) > F.bit_count(bits)).alias("_flawed"),
        *extra_aggs,
    )


def _pages(words_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group words by ``_page``, with a row count (``_rows``) and an occupancy mask (``_used``).

    Two parallel arrays hold each non-empty word's bits (``_bits``) and its row offset within the
    page (``_in_page``).
    """
    pages_df = (
        words_df.where("_bits <> 0")
        .groupBy(*keys, F.shiftright("_word", 6).alias("_page"))
        .agg(
            F.sum(F.bit_count("_bits")).alias("_rows"),
            F.expr("bit_or(shiftleft(1L, int(_word & 63)))").alias("_used"),
            F.sort_array(F.collect_list(F.struct("_word", "_bits")))["_bits"].alias(
                "_bits"
            ),
        )
    )
    offset_sql = (
        "aggregate(slice(_bits, 1, slot), 0, (total, bits) -> total + bit_count(bits))"
    )
    return pages_df.selectExpr(
        "*", f"transform(_bits, (own, slot) -> smallint({offset_sql})) AS _in_page"
    )


def _count_bits_below_sql(bits: str, position: str) -> str:
    return f"bit_count({bits} & ~shiftleft(-1L, int({position} & 63)))"
