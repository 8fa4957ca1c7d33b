import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
    uses_python_udf,
    table,
    words_of,
)
from vitalgrid.llm.quality import (
    QualityRule,
    filter_by_quality,
    apply_quality_rules,
    profile_rules,
)

GOOD_TEXT = generate_text(80, 1)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, 2),
    "repeated_phrases": " ".join([generate_text(30, 3)] * 2),
    "repeated_lines": "\n".join(
        f"{generate_text(9, seed)}\nmenu\nhome" for seed in range(12)
    ),
    "symbols": GOOD_TEXT.replace(" ", "# "),
    "capitals": GOOD_TEXT.upper(),
    "digits": generate_text(80, 4, "0123456789"),
    "overlong_words": " ".join(word * 8 for word in GOOD_TEXT.split()),
}
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    short_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c\x01 a b c a b c! a b c",
        "x\n \nx\n \nx\r",
    ]
    documents = make_edge_case_documents() + list(
        enumerate([*short_texts, *LOW_QUALITY_TEXTS.values()])
    )
    result_df = apply_quality_rules(table(spark, documents), report=METRIC_COLUMNS)
    expected = Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in documents
    )
    assert collect_row_counts(result_df, "doc_id", *METRIC_COLUMNS) == expected
    assert not uses_python_udf(result_df)


def test_each_rule_rejects_matching_low_quality_text(spark):
    result_df = apply_quality_rules(
        table(
            spark,
            enumerate([GOOD_TEXT, generate_text(50, 2), *LOW_QUALITY_TEXTS.values()]),
        )
    )
    actual = [
        (row.kept, row.rejected_by) for row in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (True, None),
        (True, None),
        *((False, name) for name in LOW_QUALITY_TEXTS),
    ]


def test_filter_preserves_input_columns(spark):
    docs_df = table(spark, make_edge_case_documents())
    filtered_df = filter_by_quality(docs_df)
    expected = [row for row in docs_df.collect() if len(words_of(row.text)) >= 50]
    assert filtered_df.columns == docs_df.columns and Counter(
        filtered_df.collect()
    ) == Counter(expected)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs_df = table(
        spark, ((n, "ab"[n % 2] + generate_text(3000, n)) for n in range(60))
    )
    rules = [
        QualityRule("dear_and_idle", lambda m: m["n_repeat_words"] < 0),
        QualityRule(
            "dear", lambda m: (m["n_repeat_words"] >= 0) & m["text"].startswith("a")
        ),
        QualityRule("cheap", lambda m: m["text"].startswith("b")),
    ]
    profiles = profile_rules(docs_df, rules)
    assert [profile.rule.name for profile in profiles] == [
        "cheap",
        "dear",
        "dear_and_idle",
    ]
    assert profiles[0].rejected == 0.5


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap",
        lambda m: F.when(m["text"] == "", F.raise_error("reached")).cast("boolean"),
    )
    rules = [QualityRule("empty", lambda m: m["n_chars"] == 0), raising_rule]
    result_df = apply_quality_rules(
        table(spark, [(1, ""), (2, "fine")]), rules, sample_rows=0
    )
    assert collect_row_counts(result_df, "doc_id", "rejected_by") == Counter(
        [(1, "empty"), (2, None)]
    )


def test_empty_input(spark):
    assert filter_by_quality(table(spark, [])).collect() == []
