"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from millwright.llm.components import connected_components
from millwright.llm.jobs import read_corpus, simhash_groups
from millwright.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    compute_simhash,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    words_of,
)


def reference_simhash(text: str | None) -> int:
    words = words_of(text, lower=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        2 ** (63 - i)
        for i, bits in enumerate(zip(*hashes, strict=True))
        if 2 * bits.count("1") > len(bits)
    )


def find_pairs_within_hamming_distance(
    fingerprints, radius: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(edges) -> dict[int, int]:
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_simhash_sets_bits_by_strict_majority():
    for text in [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "two shingles tie on bits",
        "Three WORDS only",
    ]:
        assert compute_simhash((text or "").encode(), 4) % 2**64 == reference_simhash(
            text
        )


@pytest.mark.parametrize(
    ("radius", "max_variants"),
    [(4, 10**6), (4, 3000), (4, 0), (3, 10**6), (1, 10), (0, 10)],
)
def test_fingerprint_components_match_brute_force(spark, radius, max_variants):
    rng = random.Random(8)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    perturbed = {
        c ^ sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for c in centres * 6
    }
    fingerprints = [value - 2**63 for value in perturbed]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        link_fingerprints(fingerprints_df, radius, max_variants)
    )
    assert find_connected_components(edges) == find_connected_components(
        find_pairs_within_hamming_distance(fingerprints, radius)
    )
    assert all(find_pairs_within_hamming_distance(edge, radius) for edge in edges)


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_handles_chains_stars_and_cycles(
    spark, configure, links_per_task
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = random.Random(9).sample(range(100, 400), 150)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((99, leaf) for leaf in range(50)),
        (-1, -1),
        (-3, -2),
        (-2, -3),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), links_per_task
        ).collect()
    )
    assert actual == {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }


def test_corpus_groups_match_brute_force(spark, data_dirs):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in collect_sorted_by_id(read_corpus(spark, data_dirs["typical"]))
    }
    roots = find_connected_components(
        find_pairs_within_hamming_distance(set(fingerprints.values()), 4)
    )
    min_id_by_root = {
        roots.get(value, value): doc_id
        for doc_id, value in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{value:016x}", min_id_by_root[roots.get(value, value)])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        roots
        and collect_sorted_rows(simhash_groups(spark, data_dirs["typical"])) == expected
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (3, "A b"),
        (3, "A b"),
        (3, "other"),
        (None, "alone"),
        (8, None),
        (9, " "),
        (4, "a  b"),
    ]
    rows += [(6, LONG_TEXT), (5, f"{LONG_TEXT} and more")]
    groups = collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, rows)),
        "doc_id",
        "component_id",
    )
    assert groups == [
        (None, None),
        (None, 3),
        (3, 3),
        (3, 3),
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 5),
        (8, 8),
        (9, 8),
    ]
    deduplicated = collect_sorted_rows(
        drop_near_duplicates(create_documents_df(spark, rows))
    )
    assert deduplicated == [
        (None, "alone"),
        (3, "A b"),
        (3, "other"),
        rows[-1],
        (8, None),
    ]
