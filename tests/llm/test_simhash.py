import random
import re

import numpy as np
import pytest
import xxhash

from blotter.llm.bit_slices import cluster_buckets
from blotter.llm.simhash import (
    drop_near_duplicates,
    find_hamming_components,
    find_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    collect_sorted,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_component_roots(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    roots = np.arange(len(fingerprints))
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, len(roots)).min(axis=1)
    ):
        roots = next_roots
    return roots


def generate_clustered_fingerprints(count, seed):
    """Generate distinct fingerprints that form clusters and chains. Most differ from an earlier one by a few bits."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 6, 30]))
        )
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints[-8:]) ^ flip_mask])
        )
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_clustering_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(2600, radius)
    ends = [1, 3, 64, 128, 195, 2600]
    buckets = list(zip([0, *ends], ends))
    expected = np.concatenate(
        [
            start + find_component_roots(fingerprints[start:end], radius)
            for start, end in buckets
        ]
    )
    assert np.array_equal(
        cluster_buckets(fingerprints, np.repeat(ends, np.diff([0, *ends])), radius),
        expected,
    )


def test_splitting_oversized_buckets_preserves_components(frame):
    skewed_fingerprints = [
        1 << i | 1 << j | 1 << (i * j) % 64
        for i in range(0, 64, 3)
        for j in range(0, 64, 5)
    ]
    fingerprints = np.unique(
        np.r_[
            generate_clustered_fingerprints(300, 9),
            np.array(skewed_fingerprints, np.uint64),
        ]
    )
    signed = fingerprints.view(np.int64).tolist()
    components = dict(
        find_hamming_components(
            frame("fingerprint bigint", zip(signed)), bucket_rows=60
        ).collect()
    )
    roots = {}
    assert [
        roots.setdefault(components[value], n) for n, value in enumerate(signed)
    ] == list(find_component_roots(fingerprints, 2))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    originals = [generate_prose(rng, 1500) for _ in range(4)]
    variants = [
        (
            100 + n,
            (
                originals[n % 4].upper()
                if n < 4
                else originals[n % 4] + f" end{n}" * (n % 3)
            ),
        )
        for n in range(24)
    ]
    return EDGE_CASE_TEXTS + variants


def brute_force(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return rows, fingerprints, find_component_roots(fingerprints, 2)


def test_near_duplicate_groups_match_brute_force(cluttered, rows):
    sorted_rows, fingerprints, roots = brute_force(rows)
    assert len(set(roots)) < len(set(fingerprints))
    expected = [
        (row[0], f"{value:016x}", sorted_rows[root][0])
        for row, value, root in zip(sorted_rows, fingerprints, roots)
    ]
    assert collect_sorted(find_near_duplicates(cluttered(rows))) == collect_sorted(
        expected
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(cluttered, rows):
    sorted_rows, _, roots = brute_force(rows)
    deduplicated_df = drop_near_duplicates(cluttered(rows))
    assert deduplicated_df.columns == cluttered(rows).columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == collect_sorted(
        sorted_rows[root] for root in set(roots)
    )


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).collect() == []
