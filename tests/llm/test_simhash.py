import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.bk_tree import BKForest
from adtally.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    find_shared_buckets,
)
from adtally.session import create_local_dataframe
from adtally.storage.scratch import ScratchDir
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, values


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return signed(sum(1 << bit for bit in majority_bits))


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(keys, radius):
    return [(a, b) for a in keys for b in keys if hamming_distance(a, b) <= radius]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(-200, 200)), min_size=1, unique=True
    ),
    st.lists(st.tuples(st.integers(0, 3), st.integers(-200, 200)), min_size=1),
    st.integers(0, 5),
)
def test_bk_tree_search_finds_exactly_the_keys_within_radius(entries, queries, radius):
    forest = BKForest.build(*np.array(entries).T)
    actual = [
        (query, (forest.buckets[node], forest.keys[node]))
        for batch in forest.search(*np.array(queries).T, radius)
        for query, node in zip(*batch, strict=True)
    ]
    expected = [
        (i, entry)
        for i, (bucket, key) in enumerate(queries)
        for entry in entries
        if entry[0] == bucket and hamming_distance(entry[1], key) <= radius
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_splitting_buckets_preserves_connected_components(spark, broadcast_bytes):
    rng = random.Random(0)
    centres = [rng.getrandbits(64)] * 30 + [rng.getrandbits(64) for _ in range(60)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(500)
    )
    keys = {signed(rng.choice(centres) ^ mask) for mask in flip_masks}
    fingerprints_df = create_local_dataframe(spark, zip(keys), "fingerprint long")
    with ScratchDir(spark) as scratch:
        edges = link_fingerprints(
            fingerprints_df, 4, scratch, 16, broadcast_bytes
        ).collect()
    assert find_components(keys, edges) == find_components(
        keys, find_pairs_within_radius(keys, 4)
    )


def test_splits_bucket_of_unrelated_fingerprints_and_preserves_components(spark):
    # All fingerprints share the first two blocks. Each near-duplicate differs by one bit in every other block.
    rng = random.Random(1)
    free_bits_mask = sum(1 << bit for bit in range(64) if bit % 6 > 1)
    originals = [rng.getrandbits(64) & free_bits_mask for _ in range(200)]
    flip_masks = [
        sum(1 << 6 * rng.randrange(10) + block for block in range(2, 6))
        for _ in originals
    ]
    near_duplicates = [
        key ^ mask for key, mask in zip(originals, flip_masks, strict=True)
    ]
    keys = set(map(signed, originals + near_duplicates))
    fingerprints_df = create_local_dataframe(spark, zip(keys), "fingerprint long")
    with ScratchDir(spark) as scratch:
        bucket_sizes = [
            row["count"]
            for row in find_shared_buckets(fingerprints_df, 4, 16, scratch).collect()
        ]
        edges = link_fingerprints(fingerprints_df, 4, scratch, 16).collect()
    assert max(bucket_sizes) <= 16
    assert find_components(keys, edges) == find_components(
        keys, find_pairs_within_radius(keys, 4)
    )


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    base = generate_text(600, seed=30)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, f"{base} {generate_text(i, i)}") for i in range(40)),
        (99, base.upper()),
    ]
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    keys = {key for _, key in fingerprints}
    components = find_components(keys, find_pairs_within_radius(keys, 4))
    assert max(map(len, components.values())) > 5

    def get_min_doc_id(key):
        doc_ids = {
            doc_id for doc_id, other_key in fingerprints if other_key in components[key]
        }
        return min(doc_ids - {None}, default=None)

    expected = [(doc_id, key, get_min_doc_id(key)) for doc_id, key in fingerprints]
    assert_same_rows(
        values(find_near_duplicate_groups(documents(spark, rows))), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(300, seed=31)
    other_text = generate_text(300, seed=32)
    rows = [
        (3, text),
        (2, text),
        (2, text),
        (None, text),
        (None, other_text),
        (5, None),
        (4, ""),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert values(deduped_df) == [(None, other_text), (2, text), (4, "")]
