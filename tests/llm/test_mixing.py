from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
    table,
)
from vitalgrid.functions.columns import create_literal_df
from vitalgrid.llm.mixing import MAX_DOMAINS, fit_mixture, train_classifier

DOMAIN_ALPHABETS = {"web": "abc", "books": "klm", "spam": "xyz"}
DOMAINS = ["web"] * 7 + ["books"] * 2 + ["spam"]
SINGLE_DOMAIN_DOCUMENTS = [
    (n, generate_text(40 + n % 50, n, DOMAIN_ALPHABETS[DOMAINS[n % 10]]))
    for n in range(1000)
]
MIXED_DOMAIN_DOCUMENTS = [
    (n, f"{generate_text(96, n, 'abc')} {generate_text(32, n, 'klm')}")
    for n in range(1000, 1100)
]
DOCUMENTS = (
    SINGLE_DOMAIN_DOCUMENTS + MIXED_DOMAIN_DOCUMENTS + make_edge_case_documents(500)
)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, domain string")


@pytest.fixture(scope="module")
def known(spark):
    edge_case_labels = [
        (None, "web"),
        (1, None),
        (0, "web"),
        (5000, "lost"),
        (9001, "blank"),
    ]
    return make_labels_df(
        spark, [(n, DOMAINS[n % 10]) for n in range(300)] + edge_case_labels
    )


def expected_tokens(rows, weight_column="rate"):
    return {
        d: sum(r[weight_column] * r.n_tokens * r.posterior[d] for r in rows)
        for d in DOMAIN_ALPHABETS
    }


def test_rates_and_sample_meet_token_targets(spark, known):
    docs = table(spark, DOCUMENTS)
    mixture = fit_mixture(docs, known, {"web": 1, "books": 1, "lost": 5}, tokens=60_000)
    rows = mixture.rates().collect()
    target_tokens = {"web": 30_000, "books": 30_000, "spam": 0}
    assert len(rows) == len(DOCUMENTS) and all(0 <= row.rate <= 4 for row in rows)
    assert expected_tokens(rows) == pytest.approx(target_tokens, abs=60)
    assert expected_tokens(rows) == pytest.approx(mixture.expected_tokens)
    assert expected_tokens(rows, "copies") == pytest.approx(target_tokens, abs=2500)

    mixed_posteriors = [
        row.posterior["books"] for row in rows if row.doc_id in range(1000, 1100)
    ]
    assert np.allclose(mixed_posteriors, 0.25, atol=0.01)
    assert np.allclose([sum(row.posterior.values()) for row in rows], 1)
    sampled_df = mixture.sample(docs)
    assert sampled_df.columns == docs.columns
    assert collect_row_counts(sampled_df, "doc_id") == Counter(
        (r.doc_id,) for r in rows for _ in range(r.copies)
    )


def test_scarcest_domain_limits_sample_size_without_upsampling(spark, known):
    docs = table(
        spark, SINGLE_DOMAIN_DOCUMENTS + [(2000, generate_text(30_000, 0, "abc"))]
    )
    rows = (
        fit_mixture(docs, known, {"web": 1, "books": 1}, max_rate=1).rates().collect()
    )
    totals = expected_tokens(rows)
    available_tokens = sum(r.n_tokens * r.posterior["books"] for r in rows)
    assert totals["books"] == pytest.approx(totals["web"], rel=0.01)
    assert totals["books"] > 0.9 * available_tokens and {
        row.copies for row in rows
    } == {0, 1}


def test_infeasible_target_saturates_at_max_rate(spark, known):
    mixture = fit_mixture(
        table(spark, SINGLE_DOMAIN_DOCUMENTS),
        known,
        {"books": 1},
        tokens=1e6,
        max_rate=2,
    )
    for row in mixture.rates().collect():
        assert row.rate == pytest.approx(
            2 * (DOMAINS[row.doc_id % 10] == "books"), abs=0.01
        )


def test_feasible_target_is_met_when_documents_have_similar_domain_mixes(spark, known):
    def generate_mixed_text(doc_id):
        web_blocks, books_blocks = (9, 7) if doc_id % 2 else (7, 9)
        return f"{generate_text(32 * web_blocks, doc_id, 'abc')} {generate_text(32 * books_blocks, doc_id, 'klm')}"

    docs = table(
        spark,
        SINGLE_DOMAIN_DOCUMENTS[:9]
        + [(doc_id, generate_mixed_text(doc_id)) for doc_id in range(1000, 1400)],
    )
    mixture = fit_mixture(docs, known, {"web": 0.51, "books": 0.49}, tokens=200_000)
    assert mixture.expected_tokens == pytest.approx(
        {"web": 102_000, "books": 98_000}, abs=200
    )


def test_classifier_caps_training_examples_but_computes_priors_from_all(spark):
    docs = table(spark, [(doc_id, f"word{doc_id}") for doc_id in range(2000)])
    labels = [(doc_id, "books" if doc_id < 4 else "web") for doc_id in range(2000)]
    unmatched_labels = [(doc_id, "books") for doc_id in range(3000, 4000)]
    classifier = train_classifier(
        docs, make_labels_df(spark, labels + unmatched_labels), max_examples=10
    )
    assert classifier.domains == ["books", "web"]
    assert (np.exp(classifier.likelihoods) > 0.01).sum(axis=1).tolist() == [4, 10]
    assert np.exp(classifier.priors) == pytest.approx([4 / 2000, 1996 / 2000])


@pytest.mark.parametrize(
    "setting", [{"tokens": -1}, {"tolerance": 0}, {"max_examples": 0}]
)
def test_rejects_invalid_settings(spark, known, setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        fit_mixture(table(spark, []), known, {"web": 1}, **setting)


def test_rejects_too_many_domains_instead_of_truncating(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, str(doc_id)) for doc_id in range(MAX_DOMAINS + 1)]
    )
    with pytest.raises(ValueError, match="domains"):
        train_classifier(table(spark, SINGLE_DOMAIN_DOCUMENTS), labels_df)


def test_keeps_every_row_once_without_labels(spark):
    docs = table(spark, make_edge_case_documents(500))
    mixture = fit_mixture(docs, make_labels_df(spark, []), {"web": 1})
    assert collect_row_counts(mixture.sample(docs), "doc_id", "text") == Counter(
        make_edge_case_documents(500)
    )


def test_empty_input(spark, known):
    assert fit_mixture(table(spark, []), known, {"web": 1}).rates().collect() == []
