"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_COLUMNS = "doc_id BIGINT, text STRING, source STRING"

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "rank",
        "size",
        "score",
        "label",
        "copy",
        "copies",
        "kept",
        "digest",
        "node",
        "removed",
    ),
    *(
        "start",
        "ids",
        "document",
        "record",
        "payload",
        "blocked",
        "pattern",
        "locator",
        "_salt",
        "_slice",
        "a.b",
    ),
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace each word at ``positions`` with ``mark`` followed by the word's index."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples. The source defaults to ``web``."""
    return make_df(spark, DOCUMENT_COLUMNS, [(*row, "web")[:3] for row in rows])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
