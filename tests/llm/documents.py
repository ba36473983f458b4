"""Small synthetic corpora for testing the text operators."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = "doc version size score kept count row file own first digest words seed spans ids runs _metadata".split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words that are unlikely to collide with those from another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


LONG_TEXT = "\n".join(generate_text(40, seed) for seed in range(9000, 11500))
# Nulls, empty, blank and long texts, a duplicate row, an id with two texts, and ids at the int64 limits.
EDGE_CASE_ROWS: list[Document] = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (904, LONG_TEXT),
    (905, generate_text(30, 905)),
    (905, generate_text(30, 905)),
    (906, generate_text(30, 906)),
    (906, generate_text(30, 907)),
    (None, generate_text(30, 908)),
    (None, None),
    (-(2**63), "ǅ İ 😀 \x00 中文 ▁ ß"),
    (2**63 - 2, "x" * 5000),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Document],
    lang: Iterable[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame plus `CONFLICTING_COLUMN_NAMES` columns. `source` and `n_chars` are null."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(lang or [None] * len(rows), pa.string()),
    }
    null_columns = {
        "source": lit(None).cast("string"),
        "n_chars": lit(None).cast("long"),
    }
    return (
        spark.createDataFrame(pa.table(columns))
        .coalesce(2)
        .withColumns(null_columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x")))
    )


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each value, or tuple of values, in `columns`."""
    return Counter(
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    )


def count_doc_ids(rows: Iterable[Document]) -> Counter:
    return Counter(doc_id for doc_id, _ in rows)
