"""Helpers for building small test corpora. All text is synthetic."""

import random

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ("th", "er", "on", "an", "ing", "ed", "st", "ly", "wh", "ea"),
    "de": ("sch", "ung", "ge", "ver", "ü", "keit", "ein", "tz", "ach", "ß"),
    "el": ("κα", "το", "μη", "ος", "πρ", "λο", "ει", "να", "ση", "δι"),
}


def generate_text(n_words, seed, lang="en"):
    """Generate a single line of ``n_words`` synthetic words, split into sentences."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * ((n_words - i) % 9 == 1) for i, word in enumerate(words)
    )


def documents(spark, rows):
    """Create a documents DataFrame from texts (auto-numbered) or tuples of the leading columns."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    padded_rows = [(*row, *(None, None, "en", "web")[len(row) :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return spark.createDataFrame(rows_with_length, DOCUMENT_COLUMNS)


def collect_by_doc_id(df, *columns):
    """Collect ``columns`` ordered by ``doc_id``, as values for one column or tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]
