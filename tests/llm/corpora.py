"""Helpers for building small test corpora. All text and identifiers in them are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Names that collide with the operators' output or intermediate columns, plus one needing quoting.
CONFLICTING_COLUMNS = (
    "row document fingerprint count word score kept n_words spans first length rate toxic domain "
    "removed edit member a.b"
).split()


def generate_text(num_words: int, seed: int, alphabet: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def make_edge_case_documents(long_text_words: int = 60_000) -> list[Document]:
    """Build documents with nulls, blanks, long text, duplicate rows and ids, and unusual Unicode."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (
            9004,
            "\n".join(
                generate_text(long_text_words // 500, seed)
                for seed in range(5000, 5500)
            ),
        ),
        (9005, generate_text(70, 9005)),
        (9005, generate_text(70, 9005)),
        (9006, generate_text(60, 9006)),
        (9006, generate_text(60, 9007)),
        (None, generate_text(80, 9008)),
        (None, None),
        (-5, "One"),
        (2**62, "ÉCOLE École école İ ß 𝔘 😀\x00 x\x1cy\x85z w J̌ <|endoftext|> it's"),
        (9009, "x" * 100_000),
    ]


def table(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with `CONFLICTING_COLUMNS` added."""
    documents = list(documents)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
    }
    extra_values = pa.array(
        ["mine" if index % 2 else None for index in range(len(documents))], pa.string()
    )
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, extra_values))
    ).coalesce(2)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def distinct_documents_by_rank(documents: Iterable[Document]) -> list[Document]:
    """Return the distinct documents sorted by id (nulls last), then by signed text hash."""

    def sort_key(document: Document) -> tuple:
        digest = xxhash.xxh64_intdigest(document[1] or "", 42)
        return document[0] is None, document[0] or 0, digest ^ 2**63

    return sorted(set(documents), key=sort_key)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of tuples, converting nested lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns).collect()))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
