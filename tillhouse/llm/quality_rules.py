"""Rule-based quality filtering: remove failing lines and reject documents that lose too much text.

The rules are column expressions, so callers can add their own. They are loosely based on Raffel et
al., "Exploring the limits of transfer learning" (2020), and on the line-wise corrections in
Penedo et al., "The RefinedWeb dataset" (2023).
"""

from collections import Counter
from collections.abc import Callable, Mapping
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import make_row_udf, run_start_mask
from tillhouse.llm.corpus import (
    WORD_PATTERN,
    with_passthrough_columns,
    expand_struct_once,
    restore_passthrough_columns,
    sanitised_text,
)

LineRule = Callable[[Column], Column]

SYMBOLS = "#*$%&|<>"
# Sentence-ending punctuation. In space-delimited scripts it must not be inside a word or number.
SENTENCE_END = r"[.!?…](?![\p{L}\p{N}])|[。！？।؟]"
# Separator between menu or breadcrumb items.
MENU_SEPARATOR = r"[|>›•·](?<=\s.)(?!\S)"
# Navigation labels, matched against the whole line.
MENU_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from site-wide notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
_MAX_BOILERPLATE_CHARS = 200
_MAX_MENU_ITEM_CHARS = 30
_MAX_NOISE_RATIO = 0.1
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def is_navigation(line: Column) -> Column:
    """Match a menu label or a list of three or more short items."""
    n_separators = F.regexp_count(line, F.lit(MENU_SEPARATOR))
    is_label = line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_LABELS)})\W*+$")
    return is_label | (
        n_separators >= F.greatest(F.length(line) / _MAX_MENU_ITEM_CHARS, F.lit(2))
    )


def is_boilerplate(line: Column) -> Column:
    """Match short lines containing a boilerplate phrase. Longer lines are assumed to be prose."""
    is_short = F.length(line) <= _MAX_BOILERPLATE_CHARS
    return is_short & F.lower(line).rlike("|".join(BOILERPLATE_PHRASES))


def has_noisy_punctuation(line: Column) -> Column:
    """Match lines that are over 10% symbols or consecutive exclamation and question marks."""
    noise_pattern = rf"[{SYMBOLS}!?](?:(?<![!?])|[!?]++)"
    return F.length(F.regexp_replace(line, noise_pattern, "")) < F.length(line) * (
        1 - _MAX_NOISE_RATIO
    )


def lacks_sentence_end(line: Column) -> Column:
    """Match lines with no sentence end in the second half, allowing a trailing address or note."""
    return ~F.substr(line, F.ceil(F.length(F.rtrim(line)) / 2).cast("int")).rlike(
        SENTENCE_END
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "noisy_punctuation": has_noisy_punctuation,
    "no_sentence_end": lacks_sentence_end,
}


def apply_quality_rules(
    docs: DataFrame,
    *,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
    min_words: int = 20,
    repeat_window: int = 8,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Remove lines that fail any of ``rules`` from ``text``, and flag which documents to keep.

    Adds these metrics of the original text: ``n_words``; ``word_chars``, the code points in words;
    ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the words covered by repeated n-grams of length ``repeat_window``.
    ``base_failed`` is true if a document has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated n-grams.

    Also adds ``removed_lines``, with each line's 0-based index and first failed rule, and
    ``lost_share``, the fraction of characters removed. ``kept`` is true unless ``base_failed`` is
    true or ``lost_share`` exceeds ``max_lost_share``. A value equal to a threshold passes.

    Blank lines are always kept. Null text becomes empty, and all metrics of an empty text are 0.
    Rows are evaluated independently, with no shuffle. See the package docstring for other edge cases.
    """

    def evaluate_line(line: Column, line_no: Column) -> Column:
        failed_rule = F.when(~line.rlike(WORD_PATTERN), F.lit(None).cast("string"))
        for name, predicate in rules.items():
            failed_rule = failed_rule.when(predicate(line), name)
        return F.struct(
            line_no.alias("line_no"), failed_rule.alias("rule"), line.alias("line")
        )

    metrics_udf = make_row_udf(
        lambda data: _compute_text_metrics(data, repeat_window),
        ", ".join(f"{name} long" for name in _METRIC_COLUMNS),
    )
    evaluation = F.struct(
        F.transform(F.split("whole", "\n"), evaluate_line).alias("lines"),
        metrics_udf(F.col("whole").cast("binary")).alias("measures"),
    )
    passed_lines = F.filter("lines", lambda line: line["rule"].isNull())
    failed_lines = F.filter("lines", lambda line: line["rule"].isNotNull())
    cleaned = (
        with_passthrough_columns(docs, whole=sanitised_text())
        .select("*", expand_struct_once(evaluation))
        .select(
            "*", "measures.*", F.array_join(passed_lines["line"], "\n").alias("text")
        )
    )
    removed_ratio = F.zeroifnull(
        F.try_divide(F.length("whole") - F.length("text"), F.length("whole"))
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return restore_passthrough_columns(
        cleaned,
        docs,
        "text",
        *_METRIC_COLUMNS,
        base_failed=base_failed,
        removed_lines=F.transform(failed_lines, lambda line: line.dropFields("line")),
        lost_share=removed_ratio,
        kept=~base_failed & (removed_ratio <= max_lost_share),
    )


def _compute_text_metrics(data: bytes, repeat_window: int) -> tuple[int, ...]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(data) - len(data.translate(None, SYMBOLS.encode())),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_ngrams(words, repeat_window),
    )


def _count_words_in_repeated_ngrams(words: list[bytes], n: int) -> int:
    """Count the words covered by n-grams that occur more than once.

    Candidates are found by hash, so long texts need only eight bytes per n-gram, and are then
    verified by exact comparison.
    """
    ngrams = zip(*(islice(words, offset, None) for offset in range(n)))
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    if not len(duplicate_hashes := sorted_hashes[~run_start_mask(sorted_hashes)]):
        return 0
    candidates = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    ngram_counts = Counter(tuple(words[start : start + n]) for start in candidates)
    starts = [
        start
        for start in candidates
        if ngram_counts[tuple(words[start : start + n])] > 1
    ]
    return sum(
        min(next_start - start, n)
        for start, next_start in pairwise([*starts, len(words)])
    )
