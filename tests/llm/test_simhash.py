import random

import pytest
from xxhash import xxh64_intdigest

from notelake.llm import queries
from notelake.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_duckdb_query,
    split_words,
)
from tests.support import assert_rows_equal, make_df, rows_of


def compute_simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    majority_bits = (2 * bits.count("1") > len(hashes) for bits in zip(*hashes))
    return sum(bit << 63 - position for position, bit in enumerate(majority_bits))


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        components |= dict.fromkeys(
            components[left] | components[right], components[left] | components[right]
        )
    return components


def find_near_duplicate_pairs(nodes, max_distance):
    return [
        (a, b) for a in nodes for b in nodes if a < b and distance(a, b) <= max_distance
    ]


def brute_force(rows):
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text, *_ in rows]
    distinct_hashes = {simhash for _, simhash in fingerprints}
    components = find_connected_components(
        distinct_hashes, find_near_duplicate_pairs(distinct_hashes, 2)
    )
    for doc_id, simhash in fingerprints:
        member_ids = [
            other_id
            for other_id, other_hash in fingerprints
            if other_hash in components[simhash]
        ]
        yield doc_id, f"{simhash:016x}", min(
            set(member_ids) - {None}, default=None
        ), len(member_ids)


def test_sample_corpus_matches_brute_force(spark, small_data):
    rows = run_duckdb_query(
        small_data, "documents", "SELECT doc_id, text FROM documents"
    )
    assert_rows_equal(
        queries.near_duplicates(spark, small_data), list(brute_force(rows))
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    long_text = generate_text(2, 3000)
    rows = EDGE_CASE_ROWS + [(100 + n, f"{long_text} edit{n}", "a") for n in range(12)]
    expected = list(brute_force(rows))
    assert (
        len({simhash for _, simhash, component, _ in expected if component == 100}) > 1
    )
    docs_df = documents(spark, rows, clashing=True)
    assert_rows_equal(find_near_duplicate_groups(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    representatives = {
        (doc_id, simhash)
        for doc_id, simhash, component, _ in expected
        if doc_id == component
    }
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id, _ in representatives]
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, limit):
    rng = random.Random(limit)
    nodes = [0, -1, -(2**63)]
    for _ in range(120):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        nodes.append((rng.choice(nodes) + 2**63 ^ flip_mask) - 2**63)
    nodes = set(nodes)
    edges = rows_of(
        find_near_duplicate_edges(make_df(spark, "bits long", zip(nodes)), limit)
    )
    assert all(distance(*edge) <= limit for edge in edges)
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_duplicate_pairs(nodes, limit)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
