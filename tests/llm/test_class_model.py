import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import lower_ascii, make_edge_case_documents, table, words_of
from vitalgrid.llm import class_model, exchange
from vitalgrid.llm.class_model import score_documents, train_class_model

# Synthetic grammar in which words cycle through the parts of speech: article, noun, verb.
WORDS_BY_POS = [
    [f"{pos}{index}" for index in range(40)] for pos in ("art", "noun", "verb")
]


def generate_sentences(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(20) for words in WORDS_BY_POS
    ).title()


def tokens(text):
    return [*words_of(lower_ascii(text)), ""]


TRAINING_DOCUMENTS = [
    (doc_id, generate_sentences(doc_id)) for doc_id in range(300)
] + make_edge_case_documents(1000)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with a local lexicon small enough that rare words need a join lookup."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(class_model, "MAX_LOCAL_WORDS", 150)
        return train_class_model(table(spark, TRAINING_DOCUMENTS), classes=6)


def get_word_classes(model, words):
    return model.item_classes[model.lexicon.look_up(pa.array(words))[0]].tolist()


def test_exchange_clustering_separates_parts_of_speech(model):
    art, noun, verb = (set(get_word_classes(model, words)) for words in WORDS_BY_POS)
    assert not (art & noun or noun & verb or verb & art)


def test_scores_match_reference_implementation(spark, model):
    train_tokens = [token for _, text in TRAINING_DOCUMENTS for token in tokens(text)]
    token_counts = Counter(train_tokens)
    train_classes = get_word_classes(model, train_tokens)
    bigram_counts = Counter(
        zip(np.roll(train_classes, 1).tolist(), train_classes, strict=True)
    )
    class_counts = Counter(train_classes)
    suffix_classes = model.item_classes[-class_model.SUFFIX_BUCKETS :].tolist()
    type_counts = Counter(get_word_classes(model, list(token_counts)) + suffix_classes)
    class_weights = {
        class_id: class_counts[class_id] + 0.1 * type_counts[class_id]
        for class_id in type_counts
    }
    successor_counts = Counter(prev_class for prev_class, _ in bigram_counts)

    def compute_reference_scores(text):
        doc_tokens = tokens(text)
        doc_classes = get_word_classes(model, doc_tokens)
        score = 0
        for token, prev_class, curr_class in zip(
            doc_tokens, np.roll(doc_classes, 1).tolist(), doc_classes, strict=True
        ):
            backoff_mass = max(successor_counts[prev_class], 1)
            smoothed_count = bigram_counts[
                prev_class, curr_class
            ] + backoff_mass * class_weights[curr_class] / sum(class_weights.values())
            score += log10(
                smoothed_count
                / (class_counts[prev_class] + backoff_mass)
                * (token_counts[token] + 0.1)
                / class_weights[curr_class]
            )
        base_score = sum(
            log10(
                (token_counts[t] + 0.1)
                / (len(train_tokens) + 0.1 * (len(token_counts) + 1))
            )
            for t in doc_tokens
        )
        return (
            len(doc_tokens),
            sum(token in token_counts for token in doc_tokens),
            base_score,
            score,
        )

    documents = make_edge_case_documents() + [
        (1, generate_sentences(1)),
        (500, generate_sentences(500)),
    ]
    rows = score_documents(table(spark, documents), model).collect()
    actual = sorted(
        (str(r.doc_id), r.n_tokens, r.n_known, r.base_score, r.score) for r in rows
    )
    expected = sorted(
        (str(doc_id), *compute_reference_scores(text)) for doc_id, text in documents
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )
    assert (model.tokens, model.vocabulary) == (len(train_tokens), len(token_counts))
    assert len(model.lexicon.words) <= 150 < model.rare_words.count()


def test_held_out_text_scores_higher_than_reversed_text(spark, model):
    texts = [
        generate_sentences(999),
        " ".join(reversed(generate_sentences(999).split())),
    ]
    forward, backward = sorted(
        score_documents(table(spark, enumerate(texts)), model).collect()
    )
    assert (
        forward.score > forward.base_score + 20
        and forward.perplexity < 50 < 500 < backward.perplexity
    )


@pytest.mark.parametrize("local_words", [2**18, 2])
def test_words_meeting_min_count_are_clustered_by_context(
    spark, monkeypatch, local_words
):
    monkeypatch.setattr(class_model, "MAX_LOCAL_WORDS", local_words)
    # These synthetic words share a suffix, and each occurs less than twice per 100,000 tokens.
    noun = "thing"
    verb = "long" * 20 + "ing"
    rare_word = "seldoming"
    texts = ["the cat sat " * 1000] * 400 + [
        f"the {noun} sat the cat {verb} the cat sat"
    ] * 20
    trained_model = train_class_model(
        table(spark, enumerate(texts + [rare_word] * 19)), classes=4
    )
    item_ids = trained_model.lexicon.look_up(
        pa.array([noun, verb, rare_word, "unseening"])
    )[0].tolist()
    assert len(set(item_ids)) == 3 and item_ids[2] == item_ids[3]
    assert get_word_classes(trained_model, [noun, verb]) == get_word_classes(
        trained_model, ["cat", "sat"]
    )
    documents = enumerate([f"the {noun} {verb}", f"the {verb} {noun}"])
    grammatical, swapped = sorted(
        score_documents(table(spark, documents), trained_model).collect()
    )
    assert grammatical.n_known == 4 and grammatical.score > swapped.score + 5


def test_exchange_converges_to_local_optimum():
    rng = np.random.default_rng(0)
    sequence = rng.zipf(1.3, 3000) % 20
    rows = list(
        exchange._unpack(exchange.count_contexts(np.roll(sequence, 1), sequence, 20))
    )

    def count_class_bigrams(classes):
        counts = np.zeros((5, 5))
        np.add.at(counts, (classes[np.roll(sequence, 1)], classes[sequence]), 1)
        return counts

    assignments = np.arange(20) % 4
    counts = count_class_bigrams(assignments)
    exchange.exchange_until_converged(rows, assignments, counts, 1e-9)
    assert (counts == count_class_bigrams(assignments)).all()
    for item, target_class in np.ndindex(20, 4):
        reassigned = np.where(np.arange(20) == item, target_class, assignments)
        assert (
            exchange.log_likelihood(count_class_bigrams(reassigned))
            <= exchange.log_likelihood(counts) + 1e-6
        )


def test_large_vocabulary_shuffles_few_rows_and_keeps_exact_counts(spark):
    num_items, rng = 20_000, np.random.default_rng(0)
    expected, partial_counts = Counter(), []
    for num_repeats in (0, 300, 70_000):
        sequence = np.r_[
            rng.permutation(num_items),
            rng.zipf(1.2, 20_000) % num_items,
            [7] * num_repeats,
        ]
        prev_items = np.roll(sequence, 1).astype(np.int32)
        next_items = sequence.astype(np.int32)
        expected.update(
            zip(prev_items.tolist(), (2 * next_items).tolist(), strict=True)
        )
        expected.update(
            zip(next_items.tolist(), (2 * prev_items + 1).tolist(), strict=True)
        )
        partial_counts.append(
            pa.Table.from_batches(
                exchange.count_contexts(prev_items, next_items, num_items)
            )
        )
    assert max(map(len, partial_counts)) < num_items / 5

    merged_df = exchange.merge_contexts(
        spark.createDataFrame(pa.concat_tables(partial_counts))
    )
    rows = list(exchange._unpack(merged_df.toArrow().to_batches()))
    assert sorted(row.item for row in rows) == list(range(num_items))
    assert expected == {
        (item, neighbor): count
        for item, neighbors, counts in rows
        for neighbor, count in zip(neighbors.tolist(), counts.tolist(), strict=True)
    }


def test_empty_input(spark):
    empty_model = train_class_model(table(spark, []), classes=4)
    assert score_documents(table(spark, []), empty_model).collect() == []
    (row,) = score_documents(table(spark, [(1, "a b")]), empty_model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -20 < row.score < 0
