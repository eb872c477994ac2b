"""Exact top-k inner product search with block-max pruning.

A *term* is a signed dimension, so query weights are never negative. The index splits its rows,
sorted by id, into blocks and stores each term's maximum per block. A query's weighted sum of these
maxima is an upper bound on every score in the block. Blocks are scored through their own forward
index in descending order of upper bound, until the bound falls below the k-th score. Queries
traverse their block orders in lockstep, so all that reach a block share one matrix multiplication.

Neither side is broadcast. Candidates are hash-partitioned into shards and queries into batches,
both of bounded size, and each task searches one shard for one batch.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from featuresieve.llm.batches import prefix_sums, ship_package
from featuresieve.llm.columns import column

_LONG = np.iinfo(np.int64)
# Target element count of a working array: upper bounds, one block's scores, or buffered hits.
_CELLS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class SearchSettings:
    """Block, shard and batch sizes. These affect performance only, not the result."""

    block_rows: int = 128
    shard_rows: int = 32_768
    batch_queries: int = 16_384


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the top ``k`` candidates for each query, excluding the query's own id.

    The output columns are query_id, rank (1-based), vec_id and score.

    Vectors are integer arrays. Shorter vectors are zero-padded, so an empty one scores 0, and
    scores are clamped to the range of a long. Ties go to the smaller id. Rows with a null id,
    vector or component are dropped. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = queries.sparkSession
    ship_package(spark)
    n_shards = max(1, math.ceil(candidates.count() / settings.shard_rows))
    n_batches = max(
        math.ceil(queries.count() / settings.batch_queries),
        math.ceil(spark.sparkContext.defaultParallelism / n_shards),
    )

    def partition(
        df: DataFrame, key: str, n_buckets: int, replica_key: str, n_replicas: int
    ) -> GroupedData:
        vectors = df.select(
            column(id_column).cast("long").alias("id"),
            column(vector_column).cast("array<long>").alias("vector"),
        ).filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        return vectors.selectExpr(
            "*",
            f"int(pmod(xxhash64(id), {n_buckets})) AS {key}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_key}",
        ).groupBy("shard", "batch")

    def search(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(batch, shard, k, settings.block_rows)

    hits = (
        partition(queries, "batch", n_batches, "shard", n_shards)
        .cogroup(partition(candidates, "shard", n_shards, "batch", n_batches))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class BlockIndex:
    """Index of one shard with ascending ``ids``. ``blocks_scored`` counts query-block pairs."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        # Pad the last block by repeating the last row, which leaves its maxima unchanged.
        rows = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        self._ids = ids
        self._forward = vectors[np.minimum(rows, len(ids) - 1)]
        self._term_maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )
        self.blocks_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return three rows (query ids, candidate ids, scores) with each query's best hit first."""
        k = min(k, len(self._ids))
        step = max(1, _CELLS_AT_ONCE // max(k, *self._forward.shape))
        slices = (slice(start, start + step) for start in range(0, len(queries), step))
        return np.hstack(
            [self._search_in_step(query_ids[s], queries[s], k) for s in slices]
        )

    def _search_in_step(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Search in lockstep rounds, each going four times as deep into a query's ranked blocks."""
        bounds = _as_long(
            np.maximum(np.hstack([queries, -queries]), 0) @ self._term_maxima.T
        )
        block_order = np.argsort(bounds)[:, ::-1]
        bounds = np.take_along_axis(bounds, block_order, axis=1)
        top_k = _BestHits(len(queries), k)
        window = slice(0, 1)
        # A block whose upper bound equals the k-th score may still contain a tie.
        while (is_candidate := bounds[:, window] >= top_k.scores[:, -1:]).any():
            should_score = np.zeros(block_order.shape[::-1], bool)
            should_score[
                block_order[:, window][is_candidate], np.nonzero(is_candidate)[0]
            ] = True
            for block in np.flatnonzero(should_score.any(axis=1)):
                active_idx = np.flatnonzero(should_score[block])
                query_idx, rows, scores = self._score(block, active_idx, queries, top_k)
                not_self = self._ids[rows] != query_ids[query_idx]
                top_k.offer(query_idx[not_self], rows[not_self], scores[not_self])
            top_k.settle()
            window = slice(window.stop, 4 * window.stop)
        query_idx, _ = filled = np.nonzero(top_k.rows < len(self._ids))
        return np.stack(
            [query_ids[query_idx], self._ids[top_k.rows[filled]], top_k.scores[filled]]
        )

    def _score(
        self, block: int, query_idx: np.ndarray, queries: np.ndarray, top_k: "_BestHits"
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, rows and scores of a block's hits at or above the k-th score."""
        self.blocks_scored += len(query_idx)
        first_row = block * self._forward.shape[1]
        vectors = self._forward[block, : len(self._ids) - first_row]
        scores = _as_long(queries[query_idx] @ vectors.T)
        hits = np.flatnonzero(scores >= top_k.scores[query_idx, -1:])
        return (
            query_idx[hits // len(vectors)],
            first_row + hits % len(vectors),
            scores.take(hits),
        )


class _BestHits:
    """Running top ``k`` ``rows`` and ``scores`` per query. Empty slots rank below any hit."""

    def __init__(self, n_queries: int, k: int):
        self.rows = np.full((n_queries, k), _LONG.max)
        self.scores = np.full((n_queries, k), _LONG.min)
        self._waiting, self._n_waiting = [], 0

    def offer(
        self, query_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Buffer hits that reach the k-th score. Ties are kept only if the row index is smaller."""
        is_better = (scores > self.scores[query_idx, -1]) | (
            rows < self.rows[query_idx, -1]
        )
        self._waiting.append((query_idx[is_better], rows[is_better], scores[is_better]))
        self._n_waiting += np.count_nonzero(is_better)
        if self._n_waiting > _CELLS_AT_ONCE:
            self.settle()

    def settle(self) -> None:
        n_queries, k = self.rows.shape
        current_hits = (
            np.repeat(np.arange(n_queries), k),
            self.rows.ravel(),
            self.scores.ravel(),
        )
        query_idx, rows, scores = map(np.concatenate, zip(current_hits, *self._waiting))
        # Unlike negation, the bitwise complement reverses the order of all longs without overflow.
        order = np.lexsort((rows, ~scores, query_idx))
        top_idx = order[prefix_sums(np.bincount(query_idx))[:-1, None] + np.arange(k)]
        self.rows, self.scores = rows[top_idx], scores[top_idx]
        self._waiting, self._n_waiting = [], 0


def _search_shard(
    batch: pa.Table, shard: pa.Table, k: int, block_rows: int
) -> pa.Table:
    hits = np.empty((3, 0), np.int64)
    if batch.num_rows and shard.num_rows:
        width = max(1, *(_vector_lengths(table).max() for table in (batch, shard)))
        (query_ids, queries), (ids, vectors) = _to_matrix(batch, width), _to_matrix(
            shard, width
        )
        dtype = _fastest_exact_type(
            _max_abs_value(queries) * _max_abs_value(vectors) * int(width)
        )
        index = BlockIndex(ids, vectors.astype(dtype), block_rows)
        hits = index.search(query_ids, queries.astype(dtype), k)
    return pa.table(list(hits), names=["query_id", "vec_id", "score"])


def _vector_lengths(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().value_lengths().to_numpy()


def _to_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their zero-padded vectors."""
    ids = table["id"].to_numpy()
    vectors = np.zeros((len(ids), width), np.int64)
    has_value = np.arange(width) < _vector_lengths(table)[:, None]
    vectors[has_value] = table["vector"].combine_chunks().flatten().to_numpy()
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort((*vectors.T[::-1], ids)) if has_duplicates else np.argsort(ids)
    order = order[np.append(ids[order][1:] != ids[order][:-1], True)]
    return ids[order], vectors[order]


def _max_abs_value(values: np.ndarray) -> int:
    return max(1, int(values.max()), -int(values.min()))


def _fastest_exact_type(max_sum: int) -> type:
    """Choose a dtype. Floats multiply fastest and are exact while every sum fits the mantissa."""
    return np.float32 if max_sum < 2**24 else np.float64 if max_sum < 2**53 else object


def _as_long(sums: np.ndarray) -> np.ndarray:
    return (
        np.clip(sums, _LONG.min, _LONG.max) if sums.dtype == object else sums
    ).astype(np.int64)
