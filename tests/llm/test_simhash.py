"""Test SimHash fingerprints against a reference implementation, and the grid join against brute-force comparison."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
import xxhash

from tallyhouse.llm.corpus import read_table, create_lookup_table
from tallyhouse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    embed_fingerprint,
    find_fingerprint_edges,
    build_grid_masks,
    group_by_simhash,
    simhash_near_duplicates,
)
from tests.llm.support import documents, generate_text, find_component_ids
from tests.support import collect_sorted_rows, get_sample_folder


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def within_hamming_distance(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Generate fingerprint chains with steps above and below the distance threshold, plus one dense cluster."""
    rng, fingerprints = Random(seed), [0, 2**64 - 1]

    def flip_random_bits(value: int, max_bits: int) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits))
        )

    for _ in range(900):
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else flip_random_bits(rng.choice(fingerprints), 7)
        )
    fingerprints += [flip_random_bits(fingerprints[5], 3) for _ in range(400)]
    return sorted({to_signed_int64(value) for value in fingerprints})


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(tile_rows=40),
        SimHashConfig(max_distance=6, segment_bits=8),
        SimHashConfig(max_distance=0),
    ],
)
def test_connected_components_match_brute_force(spark, as_if_large, settings):
    fingerprints = make_clustered_fingerprints(1)
    edges = find_fingerprint_edges(
        create_lookup_table(spark, zip(fingerprints), "node long"), settings
    ).collect()
    expected_adjacency = within_hamming_distance(fingerprints, settings.max_distance)
    adjacency = np.zeros((len(fingerprints),) * 2, bool)
    endpoints = np.searchsorted(
        fingerprints, np.array(edges, np.int64).reshape(-1, 2)
    ).T
    adjacency[endpoints[0], endpoints[1]] = adjacency[endpoints[1], endpoints[0]] = True
    assert find_component_ids(fingerprints, adjacency) == find_component_ids(
        fingerprints, expected_adjacency
    )
    assert len(edges) < expected_adjacency.sum() / 2


@pytest.mark.parametrize("points", [10**3, 10**7, 10**9, 10**11])
def test_any_four_bits_are_excluded_by_some_grid_mask(points):
    masks = build_grid_masks(points, SimHashConfig())
    rng = Random(0)
    assert len(masks) >= len(build_grid_masks(points // 100, SimHashConfig()))
    for _ in range(2000):
        boundary_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & boundary_bits == 0 for mask in masks)


def test_embedding_encodes_popcount_per_segment(spark):
    fingerprints_df = create_lookup_table(
        spark, [(to_signed_int64(0xF0_00_00_00_00_81_55_FF),)], "node long"
    )
    assert (
        fingerprints_df.select(embed_fingerprint("node", 8)).first()[0]
        == 0x0F_00_00_00_00_03_0F_FF
    )


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "oNE",
        "a b c",
        "a b c d",
        "a b c d e",
        "É é\xa0x\x1fy",
        generate_text(1, 70_000),
    ]
    actual = collect_sorted_rows(group_by_simhash(documents(spark, enumerate(texts))))
    assert [row[1] for row in actual] == [
        to_signed_int64(plain_fingerprint(text)) for text in texts
    ]
    assert [row[2] for row in actual] == [0, 0, 0, 3, 3, 5, 6, 7, 8, 9]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d, e = (generate_text(seed) for seed in range(5))
    docs_df = documents(
        spark,
        [
            (1, a),
            (1, a),
            (2, a),
            (2, b),
            (None, b),
            (None, c),
            (None, c),
            (3, d),
            (4, d),
            (5, e),
        ],
    )
    groups = collect_sorted_rows(group_by_simhash(docs_df), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (None, None),
        (None, 2),
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (1, a),
        (2, b),
        (3, d),
        (5, e),
    ]


def test_deduplication_handles_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_groups_match_brute_force(spark):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, get_sample_folder("sf0.01"), "documents"),
            "doc_id",
            "text",
        ),
        strict=True,
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        find_component_ids(doc_ids, within_hamming_distance(fingerprints, 4)),
        strict=True,
    )
    assert collect_sorted_rows(
        simhash_near_duplicates(spark, get_sample_folder("sf0.01"))
    ) == list(expected)
