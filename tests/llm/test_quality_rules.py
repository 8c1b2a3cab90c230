import random
import re

from pyspark.sql import functions as F

from tests.llm.support import collect_by_doc_id, documents, generate_text
from tests.support.compare import executed_plan
from tillhouse.llm import queries
from tillhouse.llm.quality_rules import apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Synthetic web page lines, mapped to the rule that removes each (None if retained).
LINES = {
    "Home | Shop | About us.": "navigation",
    "Home > Garden > Tools": "navigation",
    " Read more… ": "navigation",
    "This site uses cookies.": "boilerplate",
    "BUY!! NOW!! CHEAP!!": "noisy_punctuation",
    "win$$$ big### today.": "noisy_punctuation",
    "A heading of version 1.5": "no_sentence_end",
    "So. This line then goes on and on and is cut off in the": "no_sentence_end",
    "Is it so? Yes! It costs $5 at most.": None,
    'They said: "We are done."': None,
    "Write to the office if anything is unclear. desk@example.com": None,
    "これは文です。": None,
    f"{generate_text(60, 1)} Our privacy policy changed.": None,
    " \t": None,
    "": None,
}


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [words[pos : pos + 8] for pos in range(len(words) - 7)]
    repeat_starts = [pos for pos, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1]
    repeated_positions = {pos + offset for pos in repeat_starts for offset in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(5)
    parts = ["a ", "b ", "a\n", "\n", " \x0b", "🦊# ", "\x1c\x85<", "\r\n"]
    weights = [9, 9, *[1] * 6]
    texts = [
        "".join(rng.choices(parts, weights, k=rng.randrange(90))) for _ in range(300)
    ]
    texts += [None, "", "a " * 8, "a " * 9]
    actual = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts)), *METRIC_COLUMNS
    )
    assert actual == list(map(reference_metrics, texts))


def test_removed_lines_report_first_failing_rule(spark):
    (row,) = apply_quality_rules(documents(spark, ["\n".join(LINES)])).collect()
    assert row.removed_lines == [
        (i, rule) for i, rule in enumerate(LINES.values()) if rule
    ]
    assert row.text == "\n".join(line for line, rule in LINES.items() if not rule)


def test_document_thresholds_are_inclusive(spark):
    body = " ".join(f"{i:02}" for i in range(23)) + " ."
    texts = [
        f"{body}\n{'x' * 29}",
        f"{body}\n{'x' * 30}",
        generate_text(19, 1),
        generate_text(20, 1),
        None,
    ]
    actual = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts)), "lost_share", "kept"
    )
    assert actual == [(0.3, True), (31 / 101, False), (0, False), (0, True), (0, False)]


def test_supports_custom_rules(spark):
    rules = {"shouting": lambda line: line == F.upper(line)}
    cleaned_df = apply_quality_rules(documents(spark, ["LOUD.\nquiet"]), rules=rules)
    assert collect_by_doc_id(cleaned_df, "text", "removed_lines") == [
        ("quiet", [(0, "shouting")])
    ]


def test_filtering_on_kept_evaluates_udf_once_without_shuffle(spark):
    plan = executed_plan(apply_quality_rules(documents(spark, ["a"])).where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, snapshots):
    labels_df = spark.read.parquet(f"{snapshots['medium']}/labels.parquet")
    result_df = queries.quality_rules(spark, snapshots["medium"]).join(
        labels_df, "doc_id"
    )
    pass_rates_df = (
        result_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
