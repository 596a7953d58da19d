from unittest.mock import patch

import numpy as np
import pytest

from notelake.llm import queries, vector_search
from notelake.llm.statements import NEAREST_VECTORS_SQL
from notelake.llm.vector_search import quantize, find_top_inner_products
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, rows_of

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, data, k):
    for query_id, query in query_vectors:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_sample_embeddings_match_sql(spark, medium_data):
    expected = run_duckdb_query(medium_data, "embeddings", NEAREST_VECTORS_SQL)
    assert_rows_equal(queries.nearest_vectors(spark, medium_data), expected)


def test_search_on_clustered_data_is_exact_with_low_replication(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids.repeat(100, axis=0) + rng.normal(scale=2, size=(2000, 16))
    data = list(enumerate(points.astype(int).tolist()))
    replicated_row_counts = []
    make_tiles = vector_search._tiles

    def tiles_spy(*args):
        tiles = make_tiles(*args)
        replicated_row_counts.append(tiles[1].count())
        return tiles

    input_dfs = (make_df(spark, VECTORS_SCHEMA, rows) for rows in (data[::10], data))
    with patch.object(vector_search, "_tiles", tiles_spy):
        result_df = find_top_inner_products(
            *input_dfs, k=5, tile_queries=10, tile_rows=60
        )
    assert_rows_equal(result_df, list(brute_force_top_k(data[::10], data, 5)))
    assert replicated_row_counts[0] < 0.2 * 20 * len(data)


def test_handles_ties_skew_and_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    data = [
        (n, [3, 1, 2] if n % 3 else rng.integers(-3, 4, 3).tolist()) for n in range(150)
    ]
    data += [
        (200, [0, 0, 0]),
        (201, []),
        (202, [5]),
        (203, [-40, 2, 1, 9]),
        (-7, [1, 1, 1]),
    ]
    duplicates = [(202, [5])] * 9
    invalid_rows = [(None, [9, 9, 9]), (300, None), (301, [9, None, 9])]
    df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, data + duplicates + invalid_rows)
    )
    result_df = find_top_inner_products(df, df, k=4, tile_queries=40, tile_rows=50)
    assert_rows_equal(result_df, list(brute_force_top_k(data, data + duplicates, 4)))


@pytest.mark.parametrize(
    ("kind", "data"),
    [
        (
            "long",
            [(1, [2**31, 1]), (2, [2**31, 1]), (3, [2**31, 2]), (4, [-(2**31), 3])],
        ),
        ("double", [(1, [0.5, 0.25]), (2, [1.5, -0.125]), (3, [-2.0, 8.0])]),
        ("long", [(1, [1])]),
        ("long", []),
    ],
    ids=["beyond doubles", "fractions", "no candidate", "no rows"],
)
def test_handles_fewer_than_k_candidates(spark, kind, data):
    df = make_df(spark, f"vec_id long, vector array<{kind}>", data)
    assert_rows_equal(
        find_top_inner_products(df, df, 20), list(brute_force_top_k(data, data, 20))
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    components = [0.5, -0.001, None, np.nan, np.inf, -np.inf]
    df = make_df(spark, "x array<float>", [(components,), (None,)])
    assert rows_of(df.select(quantize("x", 64))) == [
        ([32, -1, None, None, None, None],),
        (None,),
    ]
