"""Helpers for building small test corpora. All texts and vectors here are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "document",
        "encoded",
        "entry",
        "fingerprint",
        "hash",
        "keep",
        "keep_entry",
        "key",
    ),
    *(
        "length",
        "line",
        "node",
        "place",
        "quality",
        "row",
        "Share",
        "slice",
        "strength",
        "tier",
    ),
    *("turn", "weight", "words_left", "_metadata", "odd.name"),
)


def random_text(seed: object, num_words: int) -> str:
    """Generate a string of random lowercase words with very few repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrstédk", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def document(doc_id: int | None, text: str | None, source="web", lang="en") -> tuple:
    """Build a row for the documents table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a documents DataFrame with multiple partitions from ``rows``."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build one document row per text, with sequential IDs starting at 0."""
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column to ``df`` for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMN_NAMES})


def words_of(text: str | None) -> list[bytes]:
    """Tokenize ``text`` on whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"\S+", (text or "").encode().lower())


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node ID in its component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


# Covers nulls in every column, blank and very long texts, duplicate rows, and duplicate or null IDs.
EDGE_CASE_ROWS = [
    document(1, None),
    document(2, ""),
    document(3, " \t\n\x0b\x0c\r "),
    document(4, "One", source=None, lang=None),
    document(5, "ÉCOLE École x \x00 😀 日本語"),
    document(6, "\n".join(random_text(f"long {line}", 40) for line in range(1500))),
    document(7, random_text("twice", 30)),
    document(7, random_text("twice", 30)),
    document(8, random_text("first of an id", 30), source="books"),
    document(8, random_text("second of an id", 30), source="books"),
    document(None, random_text("nameless", 30)),
    document(None, None, None, None),
    document(-(2**63), random_text("lowest id", 12), source=""),
]
