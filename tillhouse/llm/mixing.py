"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size word blocks.

1. Compute each source's target word count from its weight, subject to a repetition cap.
2. Allocate blocks to sources in proportion to their targets, by highest quotient.
3. Assign each source's documents to shards with a seeded hash. Allocate its blocks to those shards
   in proportion to their word counts, giving an integer quota per source and shard.
4. Within a shard, concatenate a source's documents in seeded order. Fill the quota with as many
   full passes as fit, then with a contiguous range of blocks starting at a seeded offset. Using a
   contiguous range splits at most two documents per source and shard.

Windows over documents are partitioned by source and shard, so a dominant source is spread across
many tasks. No Python runs on executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tillhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_passthrough_columns,
    project,
    restore_passthrough_columns,
    row_key,
    sanitised_text,
    word_count,
)
from tillhouse.operators.skew import prepare_join_side
from tillhouse.runtime import materialise

_MIN_BLOCKS_PER_TARGET = 100


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for mixing sources.

    weights: a mapping from source to weight (0 if unlisted), or an expression evaluated per source
        over the columns ``source`` and ``source_size``, such as ``F.pow("source_size", 0.7)``.
    volume: the output word count, as a multiple of the corpus word count.
    max_epochs: the maximum number of passes over a source.
    block_words: the block size in words. Reduced if the smallest target would otherwise have fewer
        than 100 blocks, so every source comes within about 1% of its target.
    shards: the number of shards. Increase it with corpus size, as a task sorts one shard's
        document sizes.
    min_shard_words: the minimum average words per shard, which limits a source's shard count.
    """

    weights: Mapping[str | None, float] | Column
    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 512
    shards: int = 4096
    min_shard_words: int = 32_768
    seed: int = 0

    def __post_init__(self):
        if min(self.block_words, self.shards, self.min_shard_words) < 1:
            raise ValueError(
                "block_words, shards and min_shard_words must be at least 1"
            )
        if min(self.volume, self.max_epochs) < 0:
            raise ValueError("volume and max_epochs can't be negative")

    def weight(self) -> Column:
        if isinstance(self.weights, Column):
            return self.weights.cast("double")
        weight_cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in self.weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(0.0))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how much to sample from each row of ``docs``, which must have a ``source`` column.

    Returns each row's ``DOC_KEY_COLUMNS``, ``doc_id``, ``source`` and ``size`` in words; its
    source's ``source_size`` and ``target``; its ``shard`` and the source's ``quota`` there, in
    blocks of ``block_words``; and the number of words ``taken``. Those consist of full ``copies``
    plus an excerpt of ``excerpt_words`` words starting at the zero-based index ``excerpt_start``.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled.
    Duplicate rows count separately. Other columns are ignored, and empty input gives an empty plan.
    The plan is deterministic for given rows and seed, regardless of row order or partitioning.
    """
    doc_sizes = materialise(
        project(
            docs,
            **row_key(_source_column()),
            doc_id=F.col("doc_id"),
            source=_source_column(),
            size=word_count(sanitised_text()),
        )
    )
    source_targets = _compute_source_targets(doc_sizes, config).withColumnRenamed(
        "source", "name"
    )
    shard_index = F.pmod(F.xxhash64(F.lit(config.seed), *DOC_KEY_COLUMNS), "own_shards")
    first_shard = F.pmod(F.xxhash64(F.lit(config.seed), "source"), config.shards)
    sharded_docs = doc_sizes.join(
        prepare_join_side(source_targets), F.col("source").eqNullSafe(F.col("name"))
    ).withColumn(
        "shard",
        (first_shard + F.floor(shard_index * config.shards / F.col("own_shards")))
        % config.shards,
    )
    shard_sizes = sharded_docs.groupBy("source_no", "shard", "blocks").agg(
        F.sum("size").alias("shard_size")
    )
    quotas = allocate_sainte_lague(
        shard_sizes,
        "quota",
        party="shard",
        votes="shard_size",
        house="blocks",
        within=["source_no"],
    )
    return _allocate_shard_quotas(
        sharded_docs.join(
            prepare_join_side(quotas.drop("blocks")), ["source_no", "shard"]
        ),
        config,
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mixed corpus, with one ``text`` row per copy or excerpt selected by ``plan_mix``.

    Adds ``shard`` and ``epoch``, the zero-based index of a document's occurrence. Unsampled rows are
    dropped. For rows with the same id, source and text, all other columns come from one of them.
    """
    texts = with_passthrough_columns(
        docs, **row_key(_source_column()), text=sanitised_text()
    ).dropDuplicates(DOC_KEY_COLUMNS)
    words_with_whitespace = F.split(
        F.regexp_replace("text", r"^\s+", ""), r"(?<=\s)(?=\S)"
    )
    excerpt = F.slice(
        words_with_whitespace, F.col("excerpt_start") + 1, F.col("excerpt_words")
    )
    occurrences = F.array_append(
        F.array_repeat("text", F.col("copies")),
        F.when(F.col("excerpt_words") > 0, F.array_join(excerpt, "")),
    )
    sampled_docs = texts.join(
        plan_mix(docs, config).where("taken > 0"), DOC_KEY_COLUMNS
    ).select(
        "*", F.posexplode(F.array_compact(occurrences)).alias("epoch", "appearance")
    )
    return restore_passthrough_columns(
        sampled_docs, docs, "shard", "epoch", text=F.col("appearance")
    )


def _source_column() -> Column:
    return F.col("source").cast("string")


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its ``target`` word count, ``blocks`` and shard count."""
    global_window = Window.partitionBy()
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    max_shards = F.floor(F.col("source_size") / config.min_shard_words)
    weighted_sources = source_sizes.withColumns(
        {
            "source_no": F.row_number().over(
                global_window.orderBy(F.asc_nulls_last("source"))
            ),
            "own_shards": _clamp(max_shards, 1, config.shards),
            "weight": config.weight(),
            "cap": F.col("source_size") * float(config.max_epochs),
            "amount": F.sum("source_size").over(global_window) * float(config.volume),
        }
    )
    targets = allocate_capped_shares(
        weighted_sources, "target", amount="amount", weight="weight", cap="cap"
    )
    min_target = F.min(F.nullifzero("target")).over(global_window)
    with_total_blocks = targets.withColumn(
        "block_words",
        _clamp(F.floor(min_target / _MIN_BLOCKS_PER_TARGET), 1, config.block_words),
    ).withColumn(
        "house",
        F.floor(F.sum("target").over(global_window) / F.col("block_words") + 0.5),
    )
    allocations = allocate_sainte_lague(
        with_total_blocks, "blocks", party="source_no", votes="target", house="house"
    )
    return allocations.drop("weight", "cap", "amount", "house")


def _allocate_shard_quotas(sharded_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Convert each shard's quota into a copy count and an excerpt range per document."""
    preceding_window = (
        Window.partitionBy("source_no", "shard")
        .orderBy(F.xxhash64(*DOC_KEY_COLUMNS, F.lit(config.seed)), *DOC_KEY_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    size = F.col("size")
    shard_size = F.col("shard_size")
    block_words = F.col("block_words")
    quota_words = F.least(
        F.col("quota") * block_words, F.floor(shard_size * float(config.max_epochs))
    )
    full_passes = F.zeroifnull(F.floor(F.try_divide(quota_words, shard_size)))
    remaining_words = quota_words - full_passes * shard_size
    n_start_positions = F.floor((shard_size - remaining_words) / block_words) + 1
    first_block = F.pmod(
        F.xxhash64(F.lit(config.seed), "source", "shard"), n_start_positions
    )
    range_start = first_block * block_words - F.col("offset")
    doc_ranges = sharded_docs.withColumn(
        "offset", F.zeroifnull(F.sum("size").over(preceding_window))
    ).withColumns(
        {
            "passes": full_passes,
            "start": _clamp(range_start, 0, size),
            "in_run": _clamp(range_start + remaining_words, 0, size)
            - _clamp(range_start, 0, size),
        }
    )
    sampled_words = F.col("passes") * size + F.col("in_run")
    has_excerpt = F.col("in_run").between(1, size - 1)
    return doc_ranges.select(
        *DOC_KEY_COLUMNS,
        *(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "shard",
            "quota",
            "block_words",
        ),
        sampled_words.alias("taken"),
        F.zeroifnull(F.floor(F.try_divide(sampled_words, size)))
        .cast("int")
        .alias("copies"),
        F.when(has_excerpt, F.col("start"))
        .otherwise(0)
        .cast("int")
        .alias("excerpt_start"),
        F.when(has_excerpt, F.col("in_run"))
        .otherwise(0)
        .cast("int")
        .alias("excerpt_words"),
    )


def _clamp(value: Column, low: int, high: int | Column) -> Column:
    return F.greatest(F.lit(low), F.least(value, F.lit(high)))
