import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    distinct_documents_by_rank,
    make_edge_case_documents,
    generate_text,
    table,
    words_of,
)
from vitalgrid.llm.passages import ANCHOR_SPACING, remove_repeated_passages
from vitalgrid.sources import workspace


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_removes_duplicate_lines_and_reports_original_offsets(spark):
    lines = [generate_text(4, seed) for seed in range(30)]
    texts = (
        "\n".join(lines[n * k % 30] for k in range(1, n % 7 + 1)) for n in range(40)
    )
    reformatted = [(100, f"é😀 new\n  {lines[1].upper().replace(' ', '\t ')}\r\nlast")]
    documents = make_edge_case_documents() + list(enumerate(texts)) + reformatted
    seen, expected = set(), {}
    for doc_id, text in distinct_documents_by_rank(documents):
        expected[doc_id, text] = []
        for words in filter(None, map(words_of, (text or "").split("\n"))):
            if (normalized_line := " ".join(words).lower()) not in seen:
                expected[doc_id, text].append(words)
            seen.add(normalized_line)

    docs_df = table(spark, documents)
    docs_df = docs_df.withColumn("original", docs_df.text)
    rows = remove_repeated_passages(docs_df, min_words=1, passage_words=None).collect()
    assert Counter((row.doc_id, row.original) for row in rows) == Counter(documents)
    for row in rows:
        remaining_lines = list(
            filter(None, map(words_of, (row.text or "").split("\n")))
        )
        assert remaining_lines == expected[row.doc_id, row.original]
        assert row.text == remove_spans(row.original, row.removed_spans)
        assert row.n_removed_chars == len(row.original or "") - len(row.text or "")


def test_removes_passages_within_lines_and_keeps_short_boilerplate(spark):
    passages = [generate_text(50, seed) for seed in range(40)] + [
        generate_text(400, 40)
    ]
    documents = make_edge_case_documents()
    for i, passage in enumerate(passages):
        for doc_id in (i, 100 + i):
            documents.append(
                (doc_id, f"{generate_text(i, 1000 + doc_id)} {passage} u{doc_id}")
            )
        documents.append(
            (200 + i, f"{generate_text(90, 200 + i)}\nAll rights reserved.")
        )
    rows = remove_repeated_passages(table(spark, documents)).collect()
    changed = {row.doc_id: row for row in rows if row.removed_spans}
    assert sorted(changed) == list(range(100, 141))
    for i, passage in enumerate(passages):
        ((start, end),) = changed[100 + i].removed_spans
        removed_text = dict(documents)[100 + i][start:end].strip()
        before, after = passage.split(removed_text)
        assert len(before.split()) < ANCHOR_SPACING > len(after.split())


def test_removes_full_passage_when_first_occurrence_is_partial(spark):
    documents, expected = [], {}
    for i in range(40):
        passage = generate_text(50 + 2 * i, i)
        documents.append((i, " ".join(passage.split()[i % 4 : -1 - i % 3])))
        documents.append((100 + i, f"s{i} {passage} t{i}"))
        documents.append((200 + i, f"u{i} {passage.upper()} v{i}"))
        documents.append((300 + i, passage))
        expected |= {200 + i: f"u{i} v{i}", 300 + i: ""}
    cleaned_df = remove_repeated_passages(table(spark, documents)).filter(
        "doc_id >= 200"
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == expected


def test_match_extension_materializes_far_fewer_rows_than_words(spark, monkeypatch):
    row_counts, original_store = [], workspace._store

    def store_and_count(*args):
        stored_df = original_store(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(workspace, "_store", store_and_count)
    unique_parts = [
        (f"{generate_text(20, 100 + n)} s{n}", f"t{n} {generate_text(20, 200 + n)}")
        for n in range(40)
    ]
    texts = [
        f"{prefix} {generate_text(50, n // 2)} {suffix}"
        for n, (prefix, suffix) in enumerate(unique_parts)
    ]
    cleaned_df = remove_repeated_passages(table(spark, enumerate(texts)))
    expected = {
        n: " ".join(unique_parts[n]) if n % 2 else text for n, text in enumerate(texts)
    }
    assert dict(cleaned_df.select("doc_id", "text").collect()) == expected
    assert max(row_counts) < sum(len(text.split()) for text in texts) / 5


def test_frequent_passage_is_fully_removed_across_slices(spark, monkeypatch):
    monkeypatch.setattr("vitalgrid.llm.passages.OCCURRENCES_PER_SLICE", 3)
    rng = random.Random(0)
    passage = generate_text(60, 0)
    documents, expected, heads, tails = [], {}, [], []

    def strip_longest_common_prefix(words, previous):
        prefix_lengths = (
            n
            for other in previous
            for n in range(len(words) + 1)
            if words[:n] == other[:n]
        )
        return words[max(prefix_lengths, default=0) :]

    for doc_id in range(30):
        head = [*rng.choices(["é", "b"], k=doc_id % 2 * 6), f"s{doc_id}"]
        tail = [*rng.choices(["c", "cc"], k=(1 - doc_id % 2) * 6), f"t{doc_id}"]
        text = " ".join([*head[::-1], passage, *tail])
        remaining_text = " ".join(
            strip_longest_common_prefix(head, heads)[::-1]
            + strip_longest_common_prefix(tail, tails)
        )
        documents += [(doc_id, text)] * 2
        expected[doc_id, remaining_text if doc_id else text] = 2
        heads, tails = [*heads, head], [*tails, tail]
    cleaned_df = remove_repeated_passages(table(spark, documents))
    assert (
        Counter(map(tuple, cleaned_df.select("doc_id", "text").collect())) == expected
    )


def test_materialized_rows_scale_linearly_when_occurrences_exceed_slice_size(
    spark, monkeypatch
):
    row_counts, original_store = [], workspace._store

    def store_and_count(*args):
        stored_df = original_store(*args)
        row_counts[-1] += stored_df.count()
        return stored_df

    monkeypatch.setattr(workspace, "_store", store_and_count)
    monkeypatch.setattr("vitalgrid.llm.passages.OCCURRENCES_PER_SLICE", 200)
    for copies in (150, 750):
        row_counts.append(0)
        unique_parts = [
            (f"{generate_text(20, 1 + n)} s{n}", f"t{n} {generate_text(20, 1000 + n)}")
            for n in range(copies)
        ]
        texts = [
            f"{prefix} {generate_text(50, 0)} {suffix}"
            for prefix, suffix in unique_parts
        ]
        cleaned_df = remove_repeated_passages(table(spark, enumerate(texts)))
        expected = dict(enumerate(map(" ".join, unique_parts))) | {0: texts[0]}
        assert dict(cleaned_df.select("doc_id", "text").collect()) == expected
    assert row_counts[1] < 5.5 * row_counts[0]


def test_paragraph_matching_ignores_line_wrapping(spark):
    documents = [(1, "a b\nc\n\nd e"), (2, "f\n\nA\nb c\n \nd\ne\ng")]
    cleaned_df = remove_repeated_passages(table(spark, documents), "paragraph", 1, None)
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == [
        "a b\nc\n\nd e",
        "f\n\nd\ne\ng",
    ]


def test_rejects_passage_words_too_small_for_min_words(spark):
    with pytest.raises(ValueError, match="passage_words"):
        remove_repeated_passages(table(spark, []), min_words=40, passage_words=50)


def test_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
