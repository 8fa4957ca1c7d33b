"""Tests for toxicity scoring. Made-up words stand in for real insults."""

import random

import numpy as np
import pytest

from tests.llm.corpora import make_edge_case_documents, generate_text, table
from vitalgrid.functions.columns import create_literal_df
from vitalgrid.llm import toxicity
from vitalgrid.llm.toxicity import score_toxicity, train_toxicity_model


def text(doc_id):
    """Generate a document that is toxic when doc_id is a multiple of four.

    Toxic documents contain either insults or a bigram whose words are harmless on their own.
    """
    rng = random.Random(doc_id)
    words = generate_text(60, doc_id, rng.choice(["abc", "xyz"])).split()
    injected_phrases = {
        0: ["Grulk,", "snarv!", "blue", "moon"],
        4: ["blue moon", "blue moon"],
    }
    for phrase in injected_phrases.get(doc_id % 8, ["moon blue", "moon blue"]):
        words[rng.randrange(60)] += f" {phrase} so"
    return " ".join(words)


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = table(
        spark,
        [(doc_id, text(doc_id)) for doc_id in range(400)]
        + make_edge_case_documents(500),
    )
    valid_labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (4, 0),
        (777, 1),
        (9001, 0),
        (9005, 0),
        (9005, 0),
        (9006, 0),
    ]
    return train_toxicity_model(
        docs_df, labels(spark, valid_labels + edge_case_labels), max_examples=200
    )


def test_classifies_held_out_texts(spark, model):
    docs_df = table(spark, [(doc_id, text(doc_id)) for doc_id in range(400, 560)])
    for row in score_toxicity(docs_df, model).collect():
        assert (row.score >= 0.7) == (row.doc_id % 4 == 0)


def test_conditional_probabilities_sum_to_one_in_both_models(model):
    models = model.models
    assert len(models.pairs) > 0 and (models.word_shares > 0).all()
    for i, previous_word in enumerate(models.words):
        bigram_indices = toxicity._lookup_indices(
            models.pairs, toxicity._hash_bigrams(previous_word[None], models.words)
        )
        backoff_mass = models.backoffs[i] * models.word_shares.sum(axis=0)
        assert np.allclose(
            models.pair_shares[bigram_indices].sum(axis=0) + backoff_mass, 1
        )


def test_edge_case_documents_score_as_non_toxic(spark, model):
    rows = score_toxicity(table(spark, make_edge_case_documents()), model).collect()
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= row.score < 0.7 for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (9001, 9002, 9003)}) == 1


def test_single_class_model_predicts_smoothed_prior(spark):
    docs_df = table(spark, [(1, "a b"), (2, "a c"), (3, None)])
    single_class_model = train_toxicity_model(docs_df, labels(spark, [(1, 0), (2, 0)]))
    assert [
        row.score for row in score_toxicity(docs_df, single_class_model).collect()
    ] == pytest.approx([0.25] * 3)


def test_empty_input(spark):
    empty_df = table(spark, [])
    assert (
        score_toxicity(
            empty_df, train_toxicity_model(empty_df, labels(spark, []))
        ).collect()
        == []
    )
