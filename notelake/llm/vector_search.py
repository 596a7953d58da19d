"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all vectors onto a unit sphere, where a higher inner product means a
shorter distance (Bachrach et al., 2014), so the triangle inequality applies. The steps are:

1. Partition the sphere into cells around pivots and compute statistics for each data cell.
2. Use the statistics to bound the search radius around each query cell's pivot.
3. Group neighboring query cells and replicate each data row only to groups that have it in range.
4. Search each group in tiles of bounded size and merge the per-tile top-k results.

The choice of pivots affects only the amount of replication, never the result. Pruning is
ineffective on unclustered vectors, where the join costs as much as a blocked scan.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from notelake.llm.texts import sizes_to_offsets
from notelake.operators.ranking import first_per_group
from notelake.scratch import stage
from notelake.shipping import ship_package

SAMPLE_ROWS_PER_PIVOT = 16
PIVOT_STEPS = 5
# Distances are at most 2, so each cell's histogram has at most 1,000 bins.
RING_WIDTH = 0.002
# Well above the accumulated rounding error of a few distances on the unit sphere.
TOLERANCE = 1e-5
INT64_INFO = np.iinfo(np.int64)


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component to floor(scale * x), or to null if it is null or non-finite."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < np.inf, F.floor(x.cast("double") * scale)),
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix


def _project_to_unit_sphere(
    vectors: pa.Array, dim: int, max_norm: float | None
) -> np.ndarray:
    """Divide data vectors by `max_norm` and append a coordinate that gives them unit norm.

    Query vectors (`max_norm=None`) are only normalized.
    """
    points = _to_matrix(vectors, dim + 1).astype(np.float64)
    norms = np.linalg.norm(points, axis=1)
    if max_norm is None:
        return points / np.where(norms > 0, norms, 1)[:, None]
    points /= max_norm
    points[:, -1] = np.sqrt(np.maximum(1 - (norms / max_norm) ** 2, 0))
    return points


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _Cells:
    """A Voronoi partition of the unit sphere."""

    pivots: np.ndarray
    max_norm: float

    @classmethod
    def fit(cls, sample: pa.Array, count: int, dim: int, max_norm: float) -> "_Cells":
        points = _project_to_unit_sphere(sample, dim, max_norm)
        pivots = points[:count].copy()
        for _ in range(PIVOT_STEPS):
            nearest = _pairwise_distances(points, pivots).argmin(axis=1)
            for cell in np.unique(nearest):
                pivots[cell] = points[nearest == cell].mean(axis=0)
        return cls(pivots, max_norm)

    def distances(self, vectors: pa.Array, are_queries: bool = False) -> np.ndarray:
        """Return the distance from each projected vector to each pivot."""
        dim = self.pivots.shape[1] - 1
        max_norm = None if are_queries else self.max_norm
        return _pairwise_distances(
            _project_to_unit_sphere(vectors, dim, max_norm), self.pivots
        )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < np.inf)
    return df.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )


def _assign_cells(
    df: DataFrame, measure: Callable[[pa.Array], list[np.ndarray]]
) -> DataFrame:
    @F.arrow_udf("cell long, distance double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(measure(vectors), ["cell", "distance"])

    return df.select("*", F.inline(F.array(assign_cell("vector"))))


def _compute_cell_stats(data: DataFrame, cells: _Cells, k: int) -> np.ndarray:
    """Return each cell's row count, radius, and a core radius covering k ids besides any given one.

    The statistics come from a histogram of pivot distances, so a dense cell doesn't become a hot key.
    """

    def find_nearest_pivot(vectors: pa.Array) -> list[np.ndarray]:
        distances = cells.distances(vectors)
        return [distances.argmin(axis=1), distances.min(axis=1)]

    by_id = _assign_cells(data, find_nearest_pivot).groupBy("cell", "vec_id")
    histogram = (
        by_id.agg(F.count("*").alias("n"), F.max("distance").alias("distance"))
        .groupBy("cell", F.floor(F.col("distance") / RING_WIDTH))
        .agg(
            F.count("*").alias("ids"),
            F.sum("n").alias("n"),
            F.max("distance").alias("distance"),
        )
    )
    stats = np.tile([0, -np.inf, np.inf], (len(cells.pivots), 1))
    for cell, bins in (
        histogram.toArrow().sort_by("distance").to_pandas().groupby("cell")
    ):
        core_radius = bins.distance.where(bins.ids.cumsum() > k, np.inf).min()
        stats[cell] = bins.n.sum(), bins.distance.max(), core_radius
    return stats.T


def _group_cells(
    pivot_distances: np.ndarray, query_counts: np.ndarray, max_queries: int
) -> list[list[int]]:
    """Group query cells in greedy nearest-neighbor order, starting a new group when one is full."""
    remaining = np.flatnonzero(query_counts).tolist()
    groups = [[remaining.pop()]]
    while remaining:
        cell = remaining.pop(pivot_distances[groups[-1][-1], remaining].argmin())
        if query_counts[groups[-1]].sum() + query_counts[cell] > max_queries:
            groups.append([])
        groups[-1].append(cell)
    return groups


def _tiles(
    queries: DataFrame,
    data: DataFrame,
    cells: _Cells,
    k: int,
    tile_queries: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate query and data rows to every `(group, part, block)` tile that needs them."""
    row_counts, radii, core_radii = _compute_cell_stats(data, cells, k)

    def compute_search_radius(vectors: pa.Array) -> list[np.ndarray]:
        distances = cells.distances(vectors, are_queries=True)
        return [
            distances.argmin(axis=1),
            distances.min(axis=1) + (distances + core_radii).min(axis=1),
        ]

    queries = stage(_assign_cells(queries, compute_search_radius))
    query_counts, search_radii = np.zeros((2, len(cells.pivots)))
    for cell, count, max_radius in (
        queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        query_counts[cell], search_radii[cell] = count, max_radius + TOLERANCE
    pivot_distances = _pairwise_distances(cells.pivots, cells.pivots)
    groups = _group_cells(pivot_distances, query_counts, tile_queries)
    is_candidate = pivot_distances - radii <= search_radii[:, None]
    layout = {
        "group": range(len(groups)),
        "cells": groups,
        "parts": [-(-int(query_counts[g].sum()) // tile_queries) for g in groups],
        "blocks": [
            int(row_counts[is_candidate[g].any(axis=0)].sum()) // tile_rows + 1
            for g in groups
        ],
    }
    layout = data.sparkSession.createDataFrame(pa.table(layout))

    @F.arrow_udf("array<long>")
    def find_target_groups(vectors: pa.Array) -> pa.Array:
        in_range = cells.distances(vectors) <= search_radii
        group_mask = np.column_stack(
            [in_range[:, group].any(axis=1) for group in groups]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(group_mask.sum(axis=1)), np.nonzero(group_mask)[1]
        )

    def hash_bucket(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count))

    def explode_buckets(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    layout_by_cell = F.broadcast(layout.withColumn("cell", F.explode("cells")))
    replicated_df = data.withColumn("group", F.explode(find_target_groups("vector")))
    return (
        queries.join(layout_by_cell, "cell").select(
            "group",
            hash_bucket("parts").alias("part"),
            explode_buckets("blocks").alias("block"),
            *data.columns,
        ),
        replicated_df.join(F.broadcast(layout), "group").select(
            "group",
            explode_buckets("parts").alias("part"),
            hash_bucket("blocks").alias("block"),
            *data.columns,
        ),
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using float64 where possible.

    float64 is fast, and exact for integers as long as every partial sum stays below 2**53.
    """
    floats = left.astype(np.float64), right.astype(np.float64)
    scores = floats[0] @ floats[1].T
    upper_bound = (
        np.abs(floats[0]).max(initial=0)
        * np.abs(floats[1]).max(initial=0)
        * left.shape[1]
    )
    if left.dtype.kind == "f" or upper_bound < 2**53:
        return scores.astype(left.dtype)
    return np.select(
        [scores >= INT64_INFO.max, scores <= INT64_INFO.min],
        [INT64_INFO.max, INT64_INFO.min],
        left @ right.T,
    )


def _search_tile(queries: pa.Table, data: pa.Table, k: int, dim: int) -> pa.Table:
    """Return each query's top k rows within one tile, processing the queries in batches."""
    data = data.sort_by("vec_id")
    ids = data["vec_id"].to_numpy()
    matrix = _to_matrix(data["vector"], dim)
    results = []
    for batch in queries.to_batches(max_chunksize=256):
        query_ids = batch["vec_id"].to_numpy()
        scores = _inner_products(_to_matrix(batch["vector"], dim), matrix)
        is_candidate = ids != query_ids[:, None]
        scores[~is_candidate] = scores.min()
        kth_index = max(len(ids) - k, 0)
        kth_score = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
        is_above = scores > kth_score
        is_tied = (scores == kth_score) & is_candidate
        max_ties = k - is_above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
        )
        top_k = {
            "query_id": query_ids[rows],
            "vec_id": ids[columns],
            "score": scores[rows, columns],
        }
        results.append(pa.table(top_k))
    return pa.concat_tables(results)


def find_top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int = 1024,
    tile_queries: int = 2048,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return the top k matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `vector`; other columns are ignored. Rows with the query's own id
    are excluded, and ties go to the smaller id. If both inputs hold integers, scores are exact
    integers that saturate at the int64 limits; otherwise they are doubles. Pivots are fitted on
    `SAMPLE_ROWS_PER_PIVOT` rows each, and the pivot count bounds all collected or broadcast data.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Short vectors
    are zero-padded. Duplicate data rows are separate candidates, while queries are deduplicated by
    id, keeping the smallest vector. A query with fewer than k candidates returns all of them, or no
    rows if it has none.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(data.sparkSession)
    input_types = (df.schema["vector"].dataType.elementType for df in (queries, data))
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    data = stage(_filter_valid_vectors(data, element_type))
    queries = stage(
        _filter_valid_vectors(queries, element_type)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    num_rows, dim, max_squared_norm = data.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    (query_dim,) = queries.agg(F.max(F.size("vector"))).first()
    if not num_rows or query_dim is None:
        schema = f"query_id long, rank int, vec_id long, score {element_type}"
        return data.sparkSession.createDataFrame([], schema)

    dim = max(dim, query_dim)
    num_pivots = min(max_pivots, num_rows // (4 * (k + 1)) + 1)
    sample_size = num_pivots * SAMPLE_ROWS_PER_PIVOT
    id_hash = F.xxhash64("vec_id")
    oversampled_df = data.filter(
        F.pmod(id_hash, F.lit(num_rows)) < 2 * sample_size
    ).union(data.limit(1))
    sample = oversampled_df.orderBy(id_hash).limit(sample_size).toArrow()["vector"]
    cells = _Cells.fit(sample, num_pivots, dim, max_squared_norm**0.5 or 1.0)
    tiled_queries, tiled_data = _tiles(queries, data, cells, k, tile_queries, tile_rows)

    def search(query_tile: pa.Table, data_tile: pa.Table) -> pa.Table:
        return (
            _search_tile(query_tile, data_tile, k, dim)
            if len(query_tile) and len(data_tile)
            else pa.table({})
        )

    tile_keys = ["group", "part", "block"]
    candidates_df = (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_data.groupBy(*tile_keys))
        .applyInArrow(search, f"query_id long, vec_id long, score {element_type}")
    )
    top_k_df = first_per_group(
        candidates_df, ["query_id"], k, F.desc("score"), "vec_id"
    )
    return top_k_df.select(
        "query_id", F.col("posicao").cast("int").alias("rank"), "vec_id", "score"
    )
