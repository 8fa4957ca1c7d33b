"""Document keys, and helpers that isolate input columns from an operator's working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a non-null document key that sorts by `doc_id` (nulls last), then by text hash."""
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    ).alias("document")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `num_folds` is `fold`. Null ids match no fold."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `document`, `text` and `row`, nesting the input in `row` to avoid name collisions."""
    return docs.select(
        document_key(), text_or_empty().alias("text"), F.struct("*").alias("row")
    )


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns. `results` replace columns of the same name or are appended."""
    row = F.col("row")
    input_names = {
        field.name.lower(): field.name for field in wrapped_df.schema["row"].dataType
    }
    columns = {key: row[name].alias(name) for key, name in input_names.items()}
    columns |= {name: result.alias(name) for name, result in results.items()}
    return wrapped_df.select(*columns.values())
