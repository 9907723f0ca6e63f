"""Helpers for building small test corpora. All texts, languages and vectors are synthetic."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import create_lookup_table
from tallyhouse.llm.tokenization import Vocabulary

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMN_NAMES = (
    "row",
    "node",
    "cell",
    "group",
    "fingerprint",
    "component_id",
    "size",
    "draw",
    "time",
    "start",
    "length",
    "ids",
    "lane",
    "key",
    "host",
    "path",
    "digest",
    "lines",
    "vector",
    "id",
    "rank",
    "score",
    "prediction",
    "found",
    "a.b c",
)

# Syllables of four synthetic languages; the first two are closely related, as are the last two.
SYLLABLES = {
    "da": "sk en de og ik ke vær søn lig".split(),
    "sv": "sk en de och in te vär sön lig".split(),
    "es": "la que do ra ción ñe os llo mi".split(),
    "pt": "la que do ra ção nhe os lho mi".split(),
}


def generate_text(seed: int, num_words: int = 60, language: str = "da") -> str:
    """Generate deterministic pseudo-random text in a synthetic language."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of `(doc_id, text[, lang[, source]])` rows, plus colliding columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_colliding_columns(
        create_lookup_table(
            spark, padded_rows, "doc_id long, text string, lang string, source string"
        )
    )


def embeddings(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "double"
) -> DataFrame:
    """Build a multi-partition DataFrame of `(vec_id, embedding)` rows, plus colliding columns."""
    return with_colliding_columns(
        create_lookup_table(
            spark, rows, f"vec_id long, embedding array<{element_type}>"
        )
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a constant column to `df` for each name in `COLLIDING_COLUMN_NAMES`."""
    return df.coalesce(3).select(
        "*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


@cache
def vocabulary() -> Vocabulary:
    """Load the default vocabulary."""
    return Vocabulary.load()


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(vocabulary().definition)


def plain_ids(text: str | None) -> list[int]:
    """Return the reference tokenizer's token IDs for `text`, followed by the end-of-text ID."""
    return [
        *_tokenizer().encode(text or "", add_special_tokens=False).ids,
        vocabulary().end_id,
    ]


def unpack_ids(packed_ids: bytes) -> list[int]:
    """Decode a binary column value as little-endian uint32 token IDs."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def find_component_ids(ids: Sequence[Hashable], adjacency: np.ndarray) -> list:
    """Return the smallest ID in each node's connected component, given a symmetric adjacency matrix."""
    component_ids = [None] * len(ids)
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [root]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = ids[root]
                stack += np.flatnonzero(adjacency[node]).tolist()
    return component_ids
