"""Synthetic text generators and brute-force reference implementations for the operator tests."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Names that collide with the operators' temporary columns, plus some that need quoting in SQL.
CONFLICTING_COLUMNS = (
    "doc_key",
    "Text_Hash",
    "attached",
    "new_fields",
    "join_salt",
    "key_slot",
    "row",
    "key",
    "row_count",
    "set_id",
    "size",
    "count",
    "wanted",
    "grade",
    "page",
    "payload",
    "host_end",
    "queue",
    "a.b",
    "c`d e",
)


def table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def random_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, seed: object = "edit") -> str:
    """Replace the words at the given positions with tokens derived from ``seed``."""
    return " ".join(
        f"{seed}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = lowercase_words(text)
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def are_similar(one: set, other: set, percent: int = 80) -> bool:
    overlap = len(one & other)
    return overlap > 0 and 100 * overlap >= percent * (len(one) + len(other) - overlap)


def component_labels(items: Sequence, are_linked: Callable) -> list[int]:
    """Label each item with its connected component, using an all-pairs comparison."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and are_linked(items[i], items[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return labels


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
