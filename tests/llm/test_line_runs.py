import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    distinct_documents_by_rank,
    make_edge_case_documents,
    collect_row_counts,
    uses_python_udf,
    table,
)
from vitalgrid.llm.line_runs import delete_repeated_runs


def reference_deduplicate_runs(documents, min_lines):
    seen, results = set(), {}
    for doc_id, text in distinct_documents_by_rank(documents):
        lines = (text or "").split("\n")
        stripped_lines = [line.strip(" \t\x0b\x0c\r") for line in lines]
        nonblank_indices, removed_indices = [
            index for index, line in enumerate(stripped_lines) if line
        ], set()
        for start in range(len(nonblank_indices) - min_lines + 1):
            window = nonblank_indices[start : start + min_lines]
            if (run := tuple(stripped_lines[index] for index in window)) in seen:
                removed_indices.update(window)
            seen.add(run)
        remaining_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and remaining_text,
            tuple(sorted(removed_indices)),
        )
    return Counter(results[document] for document in documents)


@pytest.mark.parametrize(
    ("min_lines", "gram_lines", "kinds"), [(3, 2, 9), (5, 1, 3), (1, 1, 500)]
)
def test_winnowing_matches_brute_force(spark, min_lines, gram_lines, kinds):
    rng = random.Random(min_lines)
    lines = ["", " ", " line 0\r", *(f"line {index}" for index in range(kinds))]
    texts = ("\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(60))
    documents = make_edge_case_documents() + list(enumerate(texts))
    deduped_df = delete_repeated_runs(table(spark, documents), min_lines, gram_lines)
    expected = reference_deduplicate_runs(documents, min_lines)
    assert collect_row_counts(deduped_df, "doc_id", "text", "removed_lines") == expected
    assert sum(
        bool(removed_lines) for *_, removed_lines in expected
    ) > 10 and not uses_python_udf(deduped_df)


def test_removes_duplicate_runs_and_keeps_first_occurrence(spark):
    documents = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\ny"),
        (3, "z\na\n\nb\nc\nd\nw"),
        (4, "q\nq\nq\nq\nq"),
    ]
    deduped_df = delete_repeated_runs(table(spark, documents))
    assert {
        row.doc_id: (row.text, row.n_removed_lines) for row in deduped_df.collect()
    } == {
        None: ("", 3),
        1: ("a\nb\nc\nd", 0),
        2: ("x\na\nb\ny", 0),
        3: ("z\n\nw", 4),
        4: ("q", 4),
    }


def test_empty_input(spark):
    assert delete_repeated_runs(table(spark, [])).collect() == []
