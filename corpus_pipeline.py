"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
Labels are read from the corpus directory.

Every stage handles nulls, duplicate rows and extra columns with any name. Texts are never
truncated, and an empty input produces an empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.llm import jobs
from vitalgrid.llm.documents import WORD_PATTERN, unwrap_rows, wrap_rows
from vitalgrid.llm.line_runs import delete_repeated_runs
from vitalgrid.llm.mixing import fit_mixture
from vitalgrid.llm.near_duplicates import drop_near_duplicates
from vitalgrid.llm.packing import pack_documents
from vitalgrid.llm.quality import filter_by_quality
from vitalgrid.sources.workspace import apply_materialized_steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update n_chars, and drop documents left with no words as a result.

    Rows with no removed lines pass through unchanged, including those with null or empty text.
    """
    texts_df = wrap_rows(docs).select("row.doc_id", "row.text", "row")
    deduped_df = delete_repeated_runs(texts_df, shorter_too=True)
    is_changed = F.col("n_removed_lines") > 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
    return unwrap_rows(
        deduped_df.filter(~is_changed | F.col("text").rlike(WORD_PATTERN)), **updates
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weight. Keep all rows if no labels are usable.

    Sampling rates are capped at 1 because upsampling would undo the preceding deduplication.
    """
    labels_df = jobs.get_domain_labels(docs, jobs.read_labels(spark, sf_dir))
    return fit_mixture(docs, labels_df, jobs.DOMAIN_WEIGHTS, max_rate=1.0).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids, token checksum and sequence position."""
    packed_df = pack_documents(
        docs, jobs.resolve_tokenizer_path(), jobs.SEQUENCE_TOKENS, jobs.END_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each intermediate result is materialized as Parquet and retained until the next one is written.
    """
    *cleaning_stages, final_stage = (
        partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES
    )
    return final_stage(
        apply_materialized_steps(jobs.read_documents(spark, sf_dir), cleaning_stages)
    )
