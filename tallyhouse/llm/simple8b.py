"""Simple-8b word-aligned encoding (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of each 64-bit word are a selector that determines how many ids are packed into the other 60. An id too
wide for `inline_bits` is replaced by an escape marker and stored in a separate list, so that it does not widen the
adjacent slots. Ids are encoded in word-aligned blocks of `BLOCK_IDS`, with offsets marking where each block's words
and escapes begin. Encoding is vectorized across blocks, and any range of blocks can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets

# Ids per word and bits per id for each of the 16 selectors. The first two encode runs of zeros.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
PAYLOAD_BITS = 60

BLOCK_IDS = 1024
# Fits at least four ids per word. Vocabularies with more than 98,000 ids compress better with 20.
INLINE_BITS = 15

_UNPACKABLE_WIDTH = 255


class EncodedBlocks(NamedTuple):
    """Encoded ids. Block `b` spans `words[word_offsets[b]:word_offsets[b + 1]]`; escapes are indexed the same way."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray
    escape_mark: int


def encode(ids: np.ndarray, inline_bits: int = INLINE_BITS) -> EncodedBlocks:
    """Encode unsigned integers of up to 64 bits. `inline_bits` must be between 1 and 32."""
    if not 1 <= inline_bits <= 32:
        raise ValueError("inline_bits must be between 1 and 32")
    escape_mark = (1 << inline_bits) - 1
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    escape_idx = np.flatnonzero(ids >= escape_mark)
    residuals = ids[escape_idx].astype(np.uint64) - np.uint64(escape_mark)
    slots = np.minimum(ids, np.uint64(escape_mark))

    best_selectors = _choose_selectors(slots)
    starts = _find_word_starts(best_selectors, block_bounds)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.unique(selectors[selectors >= 2]):
        word_idx = np.flatnonzero(selectors == selector)
        first_slots = starts[word_idx]
        packed = words[word_idx]
        for offset in range(COUNTS[selector]):
            packed |= slots[first_slots + offset] << (offset * WIDTHS[selector])
        words[word_idx] = packed
    escapes = residuals.astype(np.min_scalar_type(residuals.max(initial=0)))
    return EncodedBlocks(
        words,
        np.searchsorted(starts, block_bounds),
        escapes,
        np.searchsorted(escape_idx, block_bounds),
        escape_mark,
    )


def decode(
    blocks: EncodedBlocks, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the ids at positions `[start, stop)`, or all ids by default. Only blocks in that range are read."""
    num_blocks = len(blocks.word_offsets) - 1
    stop = num_blocks * BLOCK_IDS if stop is None else max(start, stop)
    start_block = min(start // BLOCK_IDS, num_blocks)
    stop_block = min(-(-stop // BLOCK_IDS), num_blocks)
    words = blocks.words[
        blocks.word_offsets[start_block] : blocks.word_offsets[stop_block]
    ]

    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(np.array(COUNTS)[selectors])
    ids = np.zeros(starts[-1], np.uint64)
    for selector in np.unique(selectors[selectors >= 2]):
        word_idx = np.flatnonzero(selectors == selector)
        width = WIDTHS[selector]
        first_slots = starts[word_idx]
        packed = words[word_idx]
        for offset in range(COUNTS[selector]):
            ids[first_slots + offset] = (packed >> (offset * width)) & (
                (1 << width) - 1
            )
    ids[ids == blocks.escape_mark] += blocks.escapes[
        blocks.escape_offsets[start_block] : blocks.escape_offsets[stop_block]
    ]
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def _choose_selectors(slots: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most ids without crossing a block boundary."""
    widths = np.frexp(slots.astype(np.float64))[1].astype(np.uint8)
    lookahead_widths = np.concatenate(
        [widths, np.full(max(COUNTS), _UNPACKABLE_WIDTH, np.uint8)]
    )
    lookahead_widths[::BLOCK_IDS] = _UNPACKABLE_WIDTH
    best_selectors = np.full(len(slots), len(COUNTS) - 1, np.uint8)
    max_widths = widths
    for selector in reversed(range(len(COUNTS) - 1)):
        for offset in range(COUNTS[selector + 1], COUNTS[selector]):
            max_widths = np.maximum(
                max_widths, lookahead_widths[offset : offset + len(slots)]
            )
        fits = max_widths <= WIDTHS[selector]
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors


def _find_word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the position of each word's first id, advancing all blocks by one word per iteration."""
    counts = np.array(COUNTS)
    is_start = np.zeros(len(selectors), bool)
    cursors = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + counts[selectors[cursors]]
        is_active = cursors < ends
        cursors = cursors[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
