"""Builders for small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key size score kept shard rest pattern slot draw n_words pii language n_tokens digest "
    "hit_words contaminated component_id rejected_by taken_for epoch pos col label n_lines removed "
    "original s r dropped_lines a.b"
).split()


def documents(spark: SparkSession, rows: list[tuple] | list[str | None]) -> DataFrame:
    """Create a documents DataFrame from tuples, or from texts with their index as ``doc_id``."""
    records = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, records)


def make_benchmark_df(spark: SparkSession, items: list[tuple]) -> DataFrame:
    return make_df(spark, "item_id bigint, text string", items)


def random_words(rng: Random, count: int, vocab_size: int = 5_000) -> list[str]:
    """Generate random alphabetic words."""
    numbers = (str(rng.randrange(vocab_size)) for _ in range(count))
    return [
        number.translate(str.maketrans("0123456789", "aeioulmnst"))
        for number in numbers
    ]


def random_text(seed: int, word_count: int) -> str:
    return " ".join(random_words(Random(seed), word_count))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, duplicate rows and ids."""
    typical_text = random_text(1, 80)
    return [
        (None, None, None, None, None),
        (None, typical_text, "en", "web", 1),
        (1, None, "en", "web", 0),
        (2, "", None, "web", 0),
        (3, " \t\r\n\x0b\x0c", "de", None, 6),
        (4, typical_text, "en", "web", None),
        (4, typical_text, "en", "web", None),
        (4, random_text(2, 60), "en", "", 1),
        (5, typical_text, "en", "books", 1),
        (-(2**63), "\x00 \U0001f600 é 中文", "zh", "中", 1),
        (2**63 - 1, random_text(3, 40_000), "en", "books", 1),
        (6, "x" * 200_000, "en", "books", 1),
        (7, "7 " * 30_000, "en", "books", 1),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
