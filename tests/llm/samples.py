"""Helpers for building small synthetic test corpora."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

SYLLABLES = "ba che di fö gu ka lé mi no pa ri su ti vo wa ze".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key rank size length start end score features probability fingerprint group kept run "
    "content lines origin piece ids offset text_hash candidates label training turn_ _chunk _salt"
).split()


def words(rng: Random, num_words: int) -> list[str]:
    """Generate random words with few duplicates."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate a text of `num_words` random words."""
    return " ".join(words(rng, num_words))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build null, empty, blank and very long texts, a duplicate row, a shared ID and null IDs."""
    rng = Random(99)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "Ünï😀code İ ſ\x00K",
        generate_text(rng, 30_000),
    ]
    duplicate_row = (
        first_id + 10,
        generate_text(rng, 70) + "\n" + generate_text(rng, 9),
    )
    same_id_rows = [(first_id + 11, generate_text(rng, 60)) for _ in range(2)]
    null_id_rows = [(None, generate_text(rng, 60)), (None, None)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        *null_id_rows,
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a three-partition `(doc_id, text)` DataFrame plus columns with conflicting names."""
    docs_df = table(spark, "doc_id LONG, text STRING", rows).repartition(3)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
