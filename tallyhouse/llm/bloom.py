"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built with Spark and probed inside tasks.

A key sets one bit in each of the eight 32-bit words of one block, so a probe touches a single cache line. The low
40 bits of the key's `xxhash64` select the bit positions, and the high 24 bits select the block.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 4 * WORDS_PER_BLOCK

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 128 << 20

_BLOCK_SHIFT = 5 * WORDS_PER_BLOCK


def build_filter(keys_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> np.ndarray:
    """Build a Bloom filter on the `key` column, one row per block. Capping at `max_bytes` only adds false positives."""
    required_blocks = math.ceil(keys_df.count() * BITS_PER_KEY / (8 * BLOCK_BYTES))
    num_blocks = max(
        1, min(required_blocks, max_bytes // BLOCK_BYTES, 1 << (64 - _BLOCK_SHIFT))
    )
    word_exprs = (
        f"bit_or(shiftleft(1, int(shiftright(hash, {5 * word}) & 31)))"
        for word in range(WORDS_PER_BLOCK)
    )
    blocks_df = (
        keys_df.select(F.xxhash64("key").alias("hash"))
        .groupBy(
            (F.shiftrightunsigned("hash", _BLOCK_SHIFT) % num_blocks).alias("block")
        )
        .agg(*map(F.expr, word_exprs))
    )
    block_indices, *word_columns = (
        column.to_numpy() for column in blocks_df.toArrow().columns
    )
    bits = np.zeros((num_blocks, WORDS_PER_BLOCK), np.int32)
    bits[block_indices] = np.column_stack(word_columns)
    return bits


def might_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Probe the filter with each key's `xxhash64`. False means the key is definitely absent."""
    blocks = bits[(hashes.view(np.uint64) >> _BLOCK_SHIFT) % len(bits)]
    bit_positions = (hashes[:, None] >> (5 * np.arange(WORDS_PER_BLOCK))) & 31
    return ((blocks >> bit_positions) & 1).all(axis=1)
