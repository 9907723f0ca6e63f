"""Tokenize full texts using a vocabulary file from the `tokenizers` library.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the format training loaders read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

DEFAULT_FILE = "byte_bpe_50k.json"
DEFAULT_END_ID = 2

# Size limit of each worker's cache of words and their token ids. Fits about 350,000 words.
CACHE_BYTES = 10 << 20
# Each encoder call rehashes the cached words; batches of about this size amortize that cost.
TEXT_BYTES_PER_CALL = 3 << 20

_WORDS_PER_CALL = 500

# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition and its end-of-document id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: str | None = None, end_id: int = DEFAULT_END_ID) -> Vocabulary:
        """Load a `tokenizers` file, by default from `TOKENIZER_DIR`. It is shipped to executors with the job."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                encoding="utf-8"
            ),
            end_id,
        )


class Encoder:
    """Encodes texts to the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and only uncached words
    are passed to the library, which is several times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, vocabulary: Vocabulary, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = vocabulary.end_id.to_bytes(ID_BYTES, "little")
        self._token_bytes = _token_bytes(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = "|".join(
            re.escape(token.content) for token in added_tokens
        )
        self._cache_bytes = cache_bytes
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids followed by the end-of-document id. Texts must not be null."""
        ids = (
            self._whole(texts)
            if self._token_bytes is None
            else self._word_by_word(texts)
        )
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        if self._added_tokens:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, self._added_tokens)
            ).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        # Cached words come first so they keep their dictionary indices; new words are appended after them.
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        batch_starts = range(num_cached, len(words.dictionary), _WORDS_PER_CALL)
        new_ids = [
            self._ids_of(words.dictionary.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._remember(words.dictionary, word_ids)
        ids, id_offsets = flatten_bytes(word_ids.take(words.indices[num_cached:]))
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        word_list = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        [encoding] = self._tokenizer.encode_batch_fast(
            [word_list], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        return to_binary_array(
            ids,
            ID_BYTES
            * np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
            ),
        )

    def _remember(self, words: pa.Array, word_ids: pa.Array) -> None:
        """Cache words up to the size limit in first-seen order, which tends to put frequent words first."""
        cumulative_bytes = flatten_bytes(words)[1] + flatten_bytes(word_ids)[1]
        num_cached = (
            np.searchsorted(cumulative_bytes, self._cache_bytes, side="right") - 1
        )
        # Evict extra entries on overflow so the cache can adapt when the input language changes.
        num_cached = num_cached if num_cached == len(words) else num_cached * 3 // 4
        self._words, self._word_ids = words[:num_cached], word_ids[:num_cached]


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a function that gets the current Python worker's encoder, reusing its word cache across tasks.

    Each worker keeps its own copy of a broadcast value for as long as its tasks reference it.
    """
    encoder_cache = spark.sparkContext.broadcast([])

    def get_encoder() -> Encoder:
        if not encoder_cache.value:
            # Spark allocates one core per task, so disable the library's own threading.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            encoder_cache.value.append(Encoder(vocabulary))
        return encoder_cache.value[0]

    return get_encoder


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless this is plain byte-level BPE with the standard regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    uses_standard_split = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_plain_bpe = isinstance(model := tokenizer.model, BPE) and not (
        model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
    )
    is_lossy = tokenizer.normalizer is not None or any(
        token.lstrip or token.rstrip for token in added_tokens.values()
    )
    if (
        not (uses_standard_split and is_plain_bpe)
        or is_lossy
        or not vocab.keys() >= set(ByteLevel.alphabet())
    ):
        return None
    lengths = np.zeros(1 + max([*vocab.values(), *added_tokens]), np.int32)
    lengths[list(vocab.values())] = list(map(len, vocab))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level pre-tokenizer is guaranteed to split.

    It splits between a letter and a following non-letter, and before whitespace that follows non-whitespace.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    space_idx = np.flatnonzero(((data == 0x20) | (data == 0x0A)) & ~is_boundary[:-1])
    space_idx = space_idx[space_idx >= 2]
    prev_byte = data[space_idx - 1]
    is_boundary[space_idx] = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~_IS_MULTIBYTE_SPACE_BYTE[data[space_idx - 2]]
    )
    return is_boundary
