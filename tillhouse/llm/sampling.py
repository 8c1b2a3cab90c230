"""Bounded, deterministic document sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import DOC_KEY_COLUMNS, project, row_key, sanitised_text
from tillhouse.operators.skew import prepare_join_side
from tillhouse.runtime import materialise

_RANDOM_DRAW_RANGE = 2**52


def balanced_sample(
    docs: DataFrame, label: Column, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct documents, roughly balanced by ``label`` where possible.

    Returns ``DOC_KEY_COLUMNS``, ``label``, ``text`` and ``priority``, a document's estimated rank
    in a seeded random ordering within its label. Rows with a null label are dropped. If at most
    ``sample_size`` rows remain, all are returned. The sample is independent of row order and
    partitioning.
    """
    labelled_docs = project(docs, **row_key(label), label=label, text=sanitised_text())
    labelled_docs = labelled_docs.dropna(subset="label")
    random_draw = (
        F.pmod(F.xxhash64(F.lit(seed), *DOC_KEY_COLUMNS), F.lit(_RANDOM_DRAW_RANGE))
        / _RANDOM_DRAW_RANGE
    )
    # Pre-filter to about ``sample_size`` rows per label, regardless of corpus size.
    candidates = materialise(
        labelled_docs.join(
            prepare_join_side(labelled_docs.groupBy("label").count()), "label"
        )
        .select(
            *DOC_KEY_COLUMNS,
            "label",
            "text",
            (random_draw * F.col("count")).alias("priority")
        )
        .where(F.col("priority") < sample_size)
        .distinct()
    )
    cutoff = (
        candidates.select("priority").orderBy("priority").offset(sample_size).first()
    )
    return (
        candidates.where(F.col("priority") < cutoff["priority"])
        if cutoff
        else candidates
    )
