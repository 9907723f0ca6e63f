"""Test best-fit packing against a list-based reference implementation and by reassembling the documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.packing import (
    OpenBins,
    LruCounter,
    assemble_sequences,
    pack_documents,
    packed_pieces,
)
from tests.llm.support import (
    documents,
    plain_ids,
    generate_text,
    unpack_ids,
    vocabulary,
)
from tests.support import collect_sorted_rows, get_sample_folder

EDGE_CASE_ROWS = [
    (None, "no id"),
    (900, None),
    (901, ""),
    (902, "twice"),
    (902, "twice"),
    (903, generate_text(0, 5000)),
]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_bin_selection_matches_linear_search(lengths, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    open_fills = []
    fill_by_bin = Counter()
    for length in lengths:
        fill = max((fill for fill in open_fills if fill + length <= 20), default=0)
        if fill or (len(open_fills) == max_open_bins and length < 20):
            open_fills.remove(fill or max(open_fills))
        if fill + length < 20:
            open_fills.append(fill + length)
        bin_id, offset = bins.place(length)
        assert offset == fill == fill_by_bin[bin_id]
        assert bins.open_count == len(open_fills) <= max_open_bins
        fill_by_bin[bin_id] += length


def test_packs_every_token_exactly_once_without_gaps(spark, as_if_large):
    boundary_rows = [
        (800, "a" + " a" * 62),
        (801, "a" + " a" * 63),
        (802, "a" + " a" * 126),
    ]
    rows = (
        [(i, generate_text(i, i % 40)) for i in range(200)]
        + boundary_rows
        + EDGE_CASE_ROWS
    )
    packed_df = pack_documents(
        documents(spark, rows),
        vocabulary(),
        capacity=64,
        open_bins=8,
        lane_documents=50,
    )
    pieces = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = plain_ids(text)
        ends = sorted(range(len(ids), 0, -64))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            expected[
                doc_id, piece_index, start, end - start, tuple(ids[start:end])
            ] += 1
    assert Counter((*row[:4], tuple(unpack_ids(row.ids))) for row in pieces) == expected

    pieces_by_sequence = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        pieces_by_sequence[row.sequence_id].append(row)
    for sequence in assemble_sequences(packed_df).collect():
        parts = pieces_by_sequence.pop(sequence.sequence_id)
        assert (
            sequence.offsets
            == list(accumulate((part.length for part in parts), initial=0))[:-1]
        )
        assert (
            sequence.ids == b"".join(part.ids for part in parts)
            and len(sequence.ids) <= 4 * 64
        )
        assert sequence.doc_ids == [part.doc_id for part in parts]
    assert not pieces_by_sequence


def test_packing_does_not_depend_on_partitioning(spark):
    docs_df = documents(spark, [(i, generate_text(i, 9)) for i in range(120)])
    baseline_df, repartitioned_df = (
        pack_documents(df, vocabulary(), 100, 4, 40)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)


def test_duplicate_documents_rarely_share_a_sequence(spark):
    duplicated_df = documents(spark, [(i // 2, "a" + " a" * 8) for i in range(400)])
    assignments = collect_sorted_rows(
        pack_documents(duplicated_df, vocabulary(), 40, 10, 100),
        "doc_id",
        "sequence_id",
    )
    assert len(set(assignments)) > 380


def test_lru_counter_evicts_least_recently_used_keys():
    assert list(map(LruCounter(limit=2).count, [7, 1, 7, 2, 7, 3, 7, 1])) == [
        1,
        1,
        2,
        1,
        3,
        1,
        4,
        1,
    ]


def test_packing_handles_empty_corpus(spark):
    assert pack_documents(documents(spark, []), vocabulary()).collect() == []


def test_sample_sequence_count_is_near_optimal(spark):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, get_sample_folder("sf0.01"), "documents"),
            "doc_id",
            "text",
        )
    )
    ids_by_doc = {
        doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in texts.items()
    }
    pieces = packed_pieces(spark, get_sample_folder("sf0.01")).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, ids_by_doc.values()))
    assert len({row.sequence_id for row in pieces}) <= 1.005 * math.ceil(
        sum(map(len, ids_by_doc.values())) / 1024
    )
