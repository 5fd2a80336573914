"""Exact top-k inner-product search with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors are partitioned into shards and queries into blocks, and each task searches one shard for one block. It sorts
the shard by each dimension and scans the sorted lists from both ends. The values at the current depth give an upper
bound on the score of any unseen vector, so a query terminates as soon as that bound cannot beat its k-th result.
The per-shard results are then merged. Components are integers, so scores and ties are exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmart.llm.execution import ship_package_to_workers
from reelmart.llm.text import bind
from reelmart.operators.numbering import top_per_group
from reelmart.session import task_count
from reelmart.storage.parquet import Snapshot
from reelmart.storage.scratch import write_scratch

# Approximate maximum number of components per shard and per block. Each vector is shuffled once per block and each
# query once per shard, so both are as large as task memory comfortably allows.
PART_COMPONENTS = 2**23

_QUERY_BATCH_SIZE = 256
_MAX_STEP_SIZE = 2_048
_RESULT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
_NO_SCORE = np.iinfo(np.int64).min
# If two vectors have squared norms below this limit, their inner product and its partial sums fit in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62


def quantize(vector: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x). Return null if any is null or non-finite, or scores could overflow."""

    def floor_if_safe(scaled: Column) -> Column:
        squared_norm = F.aggregate(
            scaled, F.lit(0.0), lambda acc, value: acc + value * value
        )
        return F.when(
            squared_norm < _MAX_SQUARED_LENGTH,
            F.transform(scaled, lambda value: F.floor(value)),
        )

    return bind(
        F.transform(vector, lambda value: value.cast("double") * scale), floor_if_safe
    )


class SortedLists:
    """An index over a shard's vectors, with one sorted list per dimension. The input must be ordered by id.

    A query needs the top or bottom of a list depending on its sign. Scanning both ends lets all queries share one scan
    order, `walk`: the rows ordered by first appearance. It is split into `steps`, and a query may stop after any step.
    """

    def __init__(self, vectors: np.ndarray):
        self.values = np.empty_like(vectors)
        positions = np.arange(len(vectors))
        depths = np.minimum(positions, positions[::-1])
        min_depth = np.full(len(vectors), len(vectors))
        for dimension, column in enumerate(vectors.T):
            order = np.argsort(column, kind="stable")
            self.values[:, dimension] = column[order]
            min_depth[order] = np.minimum(min_depth[order], depths)
        self.walk = np.argsort(min_depth, kind="stable")
        self.steps = [
            (step, min_depth[self.walk[step.start]]) for step in _steps(len(vectors))
        ]
        for step, _ in self.steps:
            self.walk[step].sort()
        self.place_in_walk = np.argsort(self.walk)
        self.vectors = vectors[self.walk]

    def _bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound on the score of any vector not seen before `depth`, allowing for rounding error."""
        terms = queries.astype(float) * np.where(
            queries > 0, self.values[-1 - depth], self.values[depth]
        )
        return terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)

    def search(
        self, queries: np.ndarray, self_rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top k rows excluding self-matches, their scores, and the total number of scores computed.

        A `self_rows` entry of -1 excludes nothing. Unfilled result slots have the minimum int64 value as their score.
        """
        dtype = _select_exact_dtype(queries, self.vectors)
        queries = queries.astype(dtype)
        vectors = self.vectors.astype(dtype)
        self_pos = np.where(self_rows < 0, -1, self.place_in_walk[self_rows])
        best_rows = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        score_count = 0
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            active = np.arange(
                batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries))
            )
            for step, depth in self.steps:
                # If the bound equals the k-th score, an unseen vector could still win the tie with a smaller id.
                active = active[
                    self._bound(queries[active], depth) >= best_scores[active, -1]
                ]
                if not len(active):
                    break
                scores = queries[active] @ vectors[step].T
                score_count += scores.size
                self_matches = np.flatnonzero(
                    (self_pos[active] >= step.start) & (self_pos[active] < step.stop)
                )
                scores[self_matches, self_pos[active[self_matches]] - step.start] = (
                    _NO_SCORE
                )
                can_improve = (
                    scores.max(axis=1).astype(np.int64) >= best_scores[active, -1]
                )
                to_merge = active[can_improve]
                merged = _merge_top_k(
                    best_rows[to_merge],
                    best_scores[to_merge],
                    self.walk[step],
                    scores[can_improve],
                )
                best_rows[to_merge], best_scores[to_merge] = merged
        return best_rows, best_scores, score_count


def _steps(num_rows: int) -> Iterator[slice]:
    """Yield slices that start small to allow early termination, and double in size while their scores fit in cache."""
    start = 0
    while start < num_rows:
        stop = min(start + min(max(start, 1), _MAX_STEP_SIZE), num_rows)
        yield slice(start, stop)
        start = stop


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest exact dtype for all scores and partial sums, which are bounded by the product of the norms."""
    norms = [
        math.sqrt(np.einsum("ij,ij->i", side, side, dtype=float).max(initial=1))
        for side in (queries, vectors)
    ]
    score_bound = math.prod(norms)
    return (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else np.int64
    )


def _merge_top_k(
    best_rows: np.ndarray, best_scores: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the `scores` of `rows`, which must be ascending, into the current top k. Ties go to the smaller row."""
    k = best_rows.shape[1]
    query_indices = np.arange(len(scores))
    all_rows, all_scores = [best_rows], [best_scores]
    for _ in range(min(k, len(rows))):
        top = scores.argmax(axis=1)
        all_rows.append(rows[top])
        all_scores.append(scores[query_indices, top].astype(np.int64))
        scores[query_indices, top] = _NO_SCORE
    all_rows = np.column_stack(all_rows)
    all_scores = np.column_stack(all_scores)
    order = np.lexsort((all_rows, ~all_scores))[:, :k]
    return np.take_along_axis(all_rows, order, axis=1), np.take_along_axis(
        all_scores, order, axis=1
    )


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions), components.dtype)
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = components
    return matrix


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    dimensions = max(
        1,
        *[
            pc.max(pc.list_value_length(side["vector"])).as_py()
            for side in (queries, shard)
        ],
    )
    index = SortedLists(_to_matrix(shard["vector"], dimensions))
    query_vecs = _to_matrix(queries["vector"], dimensions)
    rows, scores, _ = index.search(
        query_vecs, pc.index_in(queries["id"], shard["id"]).fill_null(-1).to_numpy(), k
    )
    has_score = scores != _NO_SCORE
    query_ids = queries["id"].to_numpy().repeat(has_score.sum(axis=1))
    return pa.table(
        [query_ids, shard["id"].to_numpy()[rows[has_score]], scores[has_score]],
        schema=_RESULT_SCHEMA,
    )


def _prepare_vectors(vectors: DataFrame) -> Snapshot:
    """Drop rows with a null id, vector or component, deduplicate by `id` and write the result to scratch storage."""
    non_null = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    ).dropna()
    valid = non_null.filter(F.forall("vector", lambda value: value.isNotNull()))
    return write_scratch(
        valid.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _infer_dimensions_and_type(vectors: DataFrame) -> tuple[int, str]:
    """Return the maximum number of dimensions and the narrowest integer type that fits all components."""
    aggregates = [
        F.max(F.size("vector")),
        F.min(F.array_min("vector")),
        F.max(F.array_max("vector")),
    ]
    dimensions, min_value, max_value = vectors.agg(
        *map(F.zeroifnull, aggregates)
    ).first()
    magnitude = max(-min_value, max_value)
    return max(dimensions, 1), (
        "short" if magnitude < 2**15 else "int" if magnitude < 2**31 else "long"
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_vectors: int | None = None,
    block_queries: int | None = None,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`, as produced by `quantize`; other columns are not read. A query
    never matches its own id, and ties go to the smaller id. Rows with a null id, vector or component are dropped.
    For duplicate ids, only the smallest vector is kept. Short and empty vectors are zero-padded.
    If either input is empty, so is the result. By default, shards and blocks hold `PART_COMPONENTS` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    ship_package_to_workers(spark)
    query_snapshot = _prepare_vectors(queries)
    vector_snapshot = _prepare_vectors(vectors)
    dimensions, element_type = _infer_dimensions_and_type(
        query_snapshot.plus(vector_snapshot).read(spark)
    )
    rows_per_partition = max(PART_COMPONENTS // dimensions, 1)
    num_blocks = max(
        math.ceil(query_snapshot.row_count / (block_queries or rows_per_partition)), 1
    )
    min_shards = math.ceil(task_count(spark, vector_snapshot.row_count) / num_blocks)
    num_shards = max(
        math.ceil(vector_snapshot.row_count / (shard_vectors or rows_per_partition)),
        min_shards,
    )
    num_partitions = {"block": num_blocks, "shard": num_shards}

    def group_by_cell(
        snapshot: Snapshot, hash_col: str, replica_col: str
    ) -> GroupedData:
        rows = snapshot.read(spark).withColumn(
            "vector", F.col("vector").cast(f"array<{element_type}>")
        )
        hashed = rows.withColumn(
            hash_col, F.pmod(F.hash("id"), F.lit(num_partitions[hash_col]))
        )
        replicated = hashed.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_partitions[replica_col] - 1))),
        )
        return replicated.groupBy("block", "shard")

    cells = group_by_cell(query_snapshot, "block", "shard").cogroup(
        group_by_cell(vector_snapshot, "shard", "block")
    )
    schema = "query_id long, vec_id long, score long"
    shard_results = cells.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k), schema
    )
    top_k = top_per_group(shard_results, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select(
        "query_id", F.col("place").cast("int").alias("rank"), "vec_id", "score"
    )
