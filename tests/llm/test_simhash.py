"""Test SimHash and covering masks against brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import brute_force
from tests.support.results import collect_sorted_rows
from wardline.llm import queries
from wardline.llm.covering import covering_masks, find_hamming_edges
from wardline.llm.documents import read_documents
from wardline.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from wardline.sources.tables import create_small_dataframe


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_pairs(fingerprints: set[int], radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_component_ids(rows: list[tuple]) -> dict[int, int]:
    ids_by_hash = defaultdict(list)
    for doc_id, text in rows:
        ids_by_hash[reference_simhash(text)].append(doc_id)
    groups = [[value] for value in ids_by_hash] + [
        *brute_force.components(find_near_pairs(set(ids_by_hash), 4))
    ]
    members = [
        [doc_id for value in group for doc_id in ids_by_hash[value]] for group in groups
    ]
    return {doc_id: min(group) for group in members for doc_id in group}


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    rows = [
        *edge_case_rows(),
        *enumerate(["One", "a B c", "a b c D", "a b c d e", "x " * 9 + "y"]),
    ]
    actual = documents(spark, rows).select(simhash("text")).collect()
    assert [value % 2**64 for (value,) in actual] == [
        reference_simhash(row[1]) for row in rows
    ]


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_cover_all_bit_differences_within_radius(radius):
    bit_diffs = np.array(
        [*map(sum, combinations([1 << n for n in range(64)], radius))], "u8"
    )
    masks = np.array(covering_masks(radius, family=radius % 2)).view("u8")
    assert np.any([bit_diffs & mask == 0 for mask in masks], axis=0).all()


@pytest.mark.parametrize(
    "tile_size", [512, 1], ids=["whole buckets", "tiled and covered again"]
)
def test_hamming_edge_components_match_brute_force(spark, large_scale, tile_size):
    rng = random.Random(1)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        flip_bits(centre, n) for centre in centres for n in (0, rng.choice([4, 5]))
    }
    fingerprints |= {flip_bits(0, rng.randint(1, 6)) for _ in range(300)}
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    edges = find_hamming_edges(
        create_small_dataframe(spark, zip(signed), "fingerprint bigint"), 4, tile_size
    )
    assert brute_force.components(collect_sorted_rows(edges)) == brute_force.components(
        find_near_pairs(signed, 4)
    )


def test_groups_near_duplicates_transitively(spark, large_scale):
    words = generate_text(2000, 1).split()
    rows = [(n, generate_text(50, n)) for n in range(100, 110)]
    for step in range(40):
        words[50 * step] = "edited"
        rows.append((40 - step, " ".join(words)))
    expected = expected_component_ids(rows)
    assert (
        reference_simhash(rows[10][1]) ^ reference_simhash(rows[-1][1])
    ).bit_count() > 4
    assert expected[40] == 1
    groups = near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    assert dict(collect_sorted_rows(groups, "doc_id", "component_id")) == expected


def test_keeps_exactly_one_row_per_group(odd_docs, no_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    ids = [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")]
    assert ids == [None, -(2**63), 1, 4, 5, 5, 2**63 - 1]
    assert drop_near_duplicates(no_docs).isEmpty()


def test_query_matches_brute_force(spark, small_council):
    rows = collect_sorted_rows(read_documents(spark, small_council), "doc_id", "text")
    component_ids = expected_component_ids(rows)
    expected = [
        (doc_id, f"{reference_simhash(text):016x}", component_ids[doc_id])
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, small_council)) == expected
