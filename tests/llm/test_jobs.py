"""Test the jobs and pipeline with production settings, on the sample corpus and edge cases."""

from collections import Counter
from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
    table,
)
from vitalgrid.functions.columns import create_literal_df
from vitalgrid.llm import jobs, statements
from vitalgrid.llm.__main__ import main
from vitalgrid.sources.workspace import materialize

JOB_SQL_PAIRS = [
    (jobs.quality_verdicts, statements.QUALITY_FILTER_SQL),
    (jobs.texts_without_repeated_lines, statements.DEDUPLICATE_LINES_SQL),
]


@pytest.mark.parametrize(("job", "statement"), JOB_SQL_PAIRS, ids=["quality", "lines"])
def test_job_matches_reference_sql(spark, sample, job, statement):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        assert_same_table(job(spark, sample), conn.sql(statement).to_arrow_table())


def test_job_and_stage_remove_short_duplicate_runs(spark, tmp_path):
    docs = table(
        spark, enumerate(["a\nb\nc", "x\na\nb\ny", "z\n c\nz", "only", "only"])
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = {0: "a\nb\nc", 1: "x\ny", 2: "z", 3: "only"}
    job_df = jobs.texts_without_repeated_lines(spark, str(tmp_path))
    assert dict(job_df.select("doc_id", "text").collect()) == expected | {4: ""}
    stage_df = corpus_pipeline.deduplicate_lines(spark, docs, str(tmp_path))
    assert dict(stage_df.select("doc_id", "text").collect()) == expected


def test_job_distinguishes_duplicate_runs_from_isolated_duplicate_lines(
    spark, tmp_path
):
    texts = ["a\nb\nc\nd\ne", "x\nb\nc\n\nd\ne\ny\na", "e\nc\na\nb", None]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(
        jobs.texts_without_repeated_lines(spark, str(tmp_path)).collect()
    ) == [
        (0, texts[0], 0, [], 0),
        (1, "x\n\ny", 5, [1, 2, 4, 5, 7], 4),
        (2, "", 4, [0, 1, 2, 3], 0),
        (3, None, 0, [], 0),
    ]


def test_quality_filter_matches_labels_for_texts_meeting_min_length(spark, sample):
    labeled_df = jobs.quality_verdicts(spark, sample).join(
        jobs.read_labels(spark, sample), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        labeled_df.filter("n_words >= 50"), "quality", "kept"
    )
    assert confusion_matrix.keys() == {(1, True), (0, False)}


def test_toxicity_on_held_out_labels(spark, sample):
    scored_df = jobs.toxicity_scores(spark, sample).join(
        jobs.read_labels(spark, sample), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        scored_df.filter("held_out"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] > 2 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_mixture_matches_target_shares_by_true_language(spark, sample):
    rates_df = jobs.mixing_rates(spark, sample).join(
        jobs.read_documents(spark, sample), "doc_id"
    )
    token_counts = dict(
        rates_df.selectExpr("lang", "rate * n_tokens AS n")
        .groupBy("lang")
        .sum()
        .collect()
    )
    shares = {
        language: count / sum(token_counts.values())
        for language, count in token_counts.items()
    }
    assert shares == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=0.015)


def test_pii_report_counts_unobfuscated_identifiers_and_lists_all_spans(
    spark, tmp_path
):
    # These addresses are synthetic.
    documents = [(1, "é 192.0.2.1@example.org, jo [at] example.org"), (2, None)]
    table(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    main(["personal_data_report", str(tmp_path), f"{tmp_path}/report"])
    pii_row, empty_row = sorted(spark.read.parquet(f"{tmp_path}/report").collect())
    assert (pii_row[1:5], pii_row.spans) == (
        (1, 1, 0, 0),
        "email:2:23,ip:2:11,email:25:44",
    )
    assert pii_row.base_sha256 == sha256(b"email:2:23,ip:2:11").hexdigest()
    assert empty_row == (2, 0, 0, 0, 0, sha256().hexdigest(), "")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    lines = [generate_text(30, seed) for seed in range(7)]
    texts_by_id = {
        1: "\n".join(lines[:4]),
        2: "\n".join(lines[:4]),
        3: "\n".join(lines[1:]),
        4: generate_text(900, 4),
        5: generate_text(900, 4) + " more",
        6: generate_text(60, 6).upper(),
    }
    german_docs = [(n, generate_text(60, n, "klmnopqrst")) for n in range(100, 130)]
    english_docs = [(n, generate_text(60, n)) for n in range(200, 400)]
    docs = table(
        spark,
        [
            *make_edge_case_documents(1000),
            *texts_by_id.items(),
            *german_docs,
            *english_docs,
        ],
    ).selectExpr(
        "*",
        "if(doc_id BETWEEN 100 AND 199, 'de', 'en') AS lang",
        "bigint(length(text)) AS n_chars",
    )
    labels = [(n, 1, 0) for n in range(100, 400)] + [(None, 1, 0), (1, None, None)]
    labels_df = create_literal_df(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    raw, filtered, line_deduped, doc_deduped, mixed, packed = (
        Counter(row.doc_id for row in result.collect()) for result in results
    )
    assert raw - filtered == Counter([6, 9001, 9002, 9003, 9009, None, -5, 2**62])
    assert filtered - line_deduped == {2: 1} and line_deduped - doc_deduped == {
        5: 1,
        9005: 1,
    }
    remaining_text = "\n".join(lines[4:])
    assert results[2].filter("doc_id = 3").select("text", "n_chars").first() == (
        remaining_text,
        len(remaining_text),
    )
    assert mixed < doc_deduped and packed.keys() == mixed.keys()
    assert (
        sum(mixed[n] for n, _ in german_docs) > 24
        and sum(mixed[n] for n, _ in english_docs) < 100
    )


def test_pipeline_handles_empty_corpus(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        empty_df = spark.read.parquet(f"{sample}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
