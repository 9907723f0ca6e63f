"""Test tokenization, Simple-8b encoding and token files against the reference tokenizer and with exact round trips."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import simple8b
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.token_files import (
    TokenFrame,
    read_token_files,
    read_token_range,
    stored_token_digests,
    write_token_files,
)
from tallyhouse.llm.tokenization import Encoder, Vocabulary
from tests.llm.support import (
    documents,
    plain_ids,
    generate_text,
    unpack_ids,
    vocabulary,
)
from tests.support import collect_sorted_rows, get_sample_folder

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000\0'.,!7٣éÀàß語😀\u0301",
    *("  ", "'s", "'ll", "s", "the", "The", "2024", "<|endoftext|>", "<|", "endoftext"),
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(vocabulary(), cache_bytes=2000)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert [
        unpack_ids(ids) for ids in encoder.encode(pa.array(texts)).to_pylist()
    ] == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_bpe_vocab = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=49407
    )
    text = "It's  a\nTest, isn't it?"
    expected = (
        Tokenizer.from_str(word_bpe_vocab.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert unpack_ids(Encoder(word_bpe_vocab).encode(pa.array([text]))[0].as_py()) == [
        *expected,
        49407,
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8),
    st.sampled_from([1, 7, 15, 20, 32]),
    st.integers(0, 3000),
    st.integers(0, 6000),
)
def test_simple8b_round_trips_arbitrary_ids_and_ranges(runs, inline_bits, start, stop):
    rng = np.random.default_rng(0)
    chunks = [rng.integers(0, 2**bits, length, np.uint64) for bits, length in runs]
    ids = np.concatenate([np.empty(0, np.uint64), *chunks])
    blocks = simple8b.encode(ids, inline_bits)
    assert np.array_equal(simple8b.decode(blocks), ids)
    assert np.array_equal(simple8b.decode(blocks, start, stop), ids[start:stop])


def test_simple8b_word_layout_matches_documented_format():
    blocks = simple8b.encode(
        np.array([0] * 240 + [1] * 60 + [1, 2, 50_000, 4], np.uint32)
    )
    assert blocks.words.tolist() == [
        0,
        2 << 60 | 2**60 - 1,
        12 << 60 | 4 << 45 | 32_767 << 30 | 2 << 15 | 1,
    ]
    assert blocks.escapes.tolist() == [50_000 - 32_767]
    assert (blocks.word_offsets.tolist(), blocks.escape_offsets.tolist()) == (
        [0, 3],
        [0, 1],
    )


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path, as_if_large):
    edge_case_rows = [
        (None, "no id"),
        (-(2**63), "lowest"),
        (2**62, None),
        (3, ""),
        (5, "twice"),
        (5, "twice"),
        (7, generate_text(0, 30_000)),
    ]
    rows = [(1000 - 9 * i, generate_text(i)) for i in range(60)] + edge_case_rows
    output_dir = str(tmp_path / "with space")
    write_token_files(documents(spark, rows), output_dir, vocabulary(), frame_ids=1000)
    Path(output_dir, "tokens-000000-lost.s8b").write_bytes(
        b"what a lost attempt left behind"
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected_ids = [plain_ids(text) for _, text in rows]
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [unpack_ids(row.ids) for row in actual] == expected_ids
    assert [row.start for row in actual] == list(
        accumulate(map(len, expected_ids), initial=0)
    )[:-1]

    token_stream = [token for doc_tokens in expected_ids for token in doc_tokens]
    chunks = collect_sorted_rows(
        read_token_range(spark, output_dir, 1500, len(token_stream) - 700)
    )
    assert len(chunks) > 1 and chunks[0][0] == 1500
    assert [
        token for _, chunk in chunks for token in unpack_ids(chunk)
    ] == token_stream[1500:-700]


def test_empty_corpus_is_written_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary())
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "x")]), str(tmp_path), vocabulary())


def test_rejects_invalid_frame_bytes():
    with pytest.raises(ValueError, match="not a frame"):
        TokenFrame.from_bytes(bytes(200))


def test_sample_digests_match_reference_tokenizer(spark):
    texts = collect_sorted_rows(
        read_table(spark, get_sample_folder(), "documents"), "doc_id", "text"
    )
    ids = [np.array(plain_ids(text), "<u4") for _, text in texts]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(doc_tokens), zlib.crc32(doc_tokens))
        for row, start, doc_tokens in zip(texts, starts, ids, strict=False)
    ]
    assert (
        collect_sorted_rows(stored_token_digests(spark, get_sample_folder()))
        == expected
    )
