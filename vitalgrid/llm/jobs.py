"""Jobs that run each operator with production settings on the full tables in a corpus folder.

The folder holds documents.parquet (doc_id, text, lang) and labels.parquet (doc_id, quality, toxic).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.columns import any_of, named
from vitalgrid.llm import quality
from vitalgrid.llm.class_model import score_documents, train_class_model
from vitalgrid.llm.documents import in_fold
from vitalgrid.llm.fingerprints import fingerprint_documents
from vitalgrid.llm.line_runs import delete_repeated_runs
from vitalgrid.llm.mixing import fit_mixture
from vitalgrid.llm.near_duplicates import group_near_duplicates
from vitalgrid.llm.packing import pack_pieces
from vitalgrid.llm.passages import remove_repeated_passages
from vitalgrid.llm.personal_data import PII_DETECTORS, find_personal_data
from vitalgrid.llm.tokens import tokenize_and_chunk
from vitalgrid.llm.toxicity import score_toxicity, train_toxicity_model

# Target fraction of training tokens per language. Low-quality text gets zero weight.
DOMAIN_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}
SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", "quality", "toxic"
    )


def get_domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labeled document's domain: its language if quality is 1, `low_quality` if 0."""
    domain_expr = (
        "CASE quality WHEN 1 THEN lang WHEN 0 THEN 'low_quality' END AS domain"
    )
    labeled_df = docs.select("doc_id", "lang").join(labels.hint("merge"), "doc_id")
    return labeled_df.selectExpr("doc_id", domain_expr)


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates that match `DOMAIN_WEIGHTS` at the same corpus size.

    Each weighted domain has a posterior column. The remaining probability belongs to other domains.
    """
    docs = read_documents(spark, folder)
    mixture = fit_mixture(
        docs, get_domain_labels(docs, read_labels(spark, folder)), DOMAIN_WEIGHTS
    )
    posteriors = {
        f"posterior_{name}": F.coalesce(F.col("posterior")[name], F.lit(0.0))
        for name in DOMAIN_WEIGHTS
    }
    return mixture.rates().select(
        "doc_id", "n_tokens", *named(**posteriors), "rate", "copies"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a packed sequence, replacing its token ids with a checksum."""
    docs = read_documents(spark, folder)
    pieces_df = tokenize_and_chunk(
        docs, resolve_tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksummed_df, SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a class-based language model trained on 90% of the corpus."""
    docs = read_documents(spark, folder)
    is_held_out = in_fold(0, 10)
    model = train_class_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a toxicity model trained on two thirds of the labels."""
    docs = read_documents(spark, folder)
    is_held_out = in_fold(1, 3)
    model = train_toxicity_model(docs, read_labels(spark, folder).filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and report the removed spans."""
    deduped_df = remove_repeated_passages(read_documents(spark, folder))
    return deduped_df.select("doc_id", "text", "n_removed_chars", "removed_spans")


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines and individual lines, and report the removed line numbers.

    `n_run_lines` counts the lines removed in runs of three or more, which are found by winnowing.
    """
    deduped_df = delete_repeated_runs(read_documents(spark, folder), shorter_too=True)
    return deduped_df.select(
        "doc_id", "text", "n_removed_lines", "removed_lines", "n_run_lines"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's four-word-shingle SimHash and its group at Hamming distance 4."""
    return group_near_duplicates(
        read_documents(spark, folder), shingle_words=4, max_bits=4
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's weighted SimHash and the count of others within Hamming distance 3."""
    return fingerprint_documents(read_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's key metrics, whether any base rule fails, and whether all rules pass."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = quality.apply_quality_rules(
        read_documents(spark, folder), report=metric_names
    )
    metrics = {name: F.col(name) for name in metric_names}
    base_failed = any_of([rule.fails(metrics) for rule in quality.BASE_RULES])
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, plus counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])
    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *(
            count_spans(unobfuscated_spans, kind).alias(f"n_{kind}")
            for kind in PII_DETECTORS
        ),
        F.sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
