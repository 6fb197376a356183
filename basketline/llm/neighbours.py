"""Exact k-nearest-neighbour search by cosine similarity, as a block matrix join on int8-quantised vectors.

Every query block is paired with every candidate block. Their int8 matrix product estimates each
cosine within a guaranteed error bound. Only pairs that could still be in a query's top k are rescored
in double precision and pushed onto its heap, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.llm.skew import settle
from basketline.llm.workers import ship_library

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096

# Maximum number of int8 products that float32 can sum without rounding error.
_EXACT_SINGLE_TERMS = 2**24 // 127**2

# Safety margin for the error bounds, far larger than any float64 rounding error.
_ROUNDING_MARGIN = 1e-9

_PAIRS = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class QuantisedBlock:
    """Quantised vectors of equal dimension. ``scales * codes`` is within ``errors`` of each normalised vector."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "QuantisedBlock":
        # Scaling by a power of two preserves cosines and prevents overflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            ids,
            vectors,
            norms,
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def tiles(self, tile_size: int) -> Iterator["QuantisedBlock"]:
        for start in range(0, len(self.ids), tile_size):
            yield QuantisedBlock(
                *(
                    getattr(self, field.name)[start : start + tile_size]
                    for field in fields(self)
                )
            )

    def cosine_bounds(self, other: "QuantisedBlock") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each cosine, applying Cauchy-Schwarz to the quantisation errors."""
        dtype = np.float32 if self.codes.shape[1] <= _EXACT_SINGLE_TERMS else np.float64
        estimate = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scales, other.scales
        )
        error = np.outer(1 + self.errors, 1 + other.errors) - (1 - _ROUNDING_MARGIN)
        return estimate - error, estimate + error

    def cosines(
        self, row: int, other: "QuantisedBlock", other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute exact cosines. Each pair is summed separately so identical vectors tie regardless of position."""
        dot_products = (other.vectors[other_rows] * self.vectors[row]).sum(axis=1)
        return dot_products / (other.norms[other_rows] * self.norms[row])


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 8192
) -> DataFrame:
    """Return each query's ``k`` nearest candidates, or all if there are fewer, as ``query_id, rank, vec_id, score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The score is
    the cosine similarity, ranks start at 1, and ties go to the smaller id. Each query is compared with
    all candidates of the same dimension, except the one with its own id. Rows with a null id are dropped,
    as are vectors that are null, all zeros, or contain a null or non-finite value. Duplicate ids resolve
    to the smallest vector. If either input is empty, the result is empty.

    Each task holds about ``block_rows`` vectors from each side, even if many vectors are identical.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library(queries.sparkSession)
    queries, candidates = settle(_valid_embeddings(queries)), settle(
        _valid_embeddings(candidates)
    )
    query_blocks, candidate_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )
    left = queries.withColumn(
        "across", _explode_block_ids(candidate_blocks)
    ).withColumn("down", _block_id(query_blocks))
    right = candidates.withColumn("down", _explode_block_ids(query_blocks)).withColumn(
        "across", _block_id(candidate_blocks)
    )

    def search_cogroup(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not (query_rows.num_rows and candidate_rows.num_rows):
            return _PAIRS.empty_table()
        pairs = search_block(
            _to_quantised_block(query_rows), _to_quantised_block(candidate_rows), k
        )
        return pa.Table.from_pylist(
            [dict(zip(_PAIRS.names, pair)) for pair in pairs], _PAIRS
        )

    # Blocks are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_keys = ("down", "across", "dimensions")
    left, right = (
        df.repartition(num_partitions, *block_keys).groupBy(*block_keys)
        for df in (left, right)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        left.cogroup(right)
        .applyInArrow(search_cogroup, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def search_block(
    queries: QuantisedBlock, candidates: QuantisedBlock, k: int
) -> Iterator[tuple[int, int, float]]:
    """Yield (query id, candidate id, cosine) for each query's top ``k`` candidates in one block."""
    for tile_queries in queries.tiles(_TILE_QUERIES):
        heaps = [[] for _ in tile_queries.ids]
        for tile_candidates in candidates.tiles(_TILE_CANDIDATES):
            _merge_tile(heaps, tile_queries, tile_candidates, k)
        for query_id, heap in zip(tile_queries.ids.tolist(), heaps):
            yield from ((query_id, ~inverted_id, score) for score, inverted_id in heap)


def _merge_tile(
    heaps: list[list], queries: QuantisedBlock, candidates: QuantisedBlock, k: int
) -> None:
    """Update each query's top-k min-heap. The root is the worst entry: lowest score, then largest id."""
    lower, upper = queries.cosine_bounds(candidates)
    non_self_mask = queries.ids[:, None] != candidates.ids
    lower[~non_self_mask] = -np.inf
    kth_lower = (
        np.partition(lower, -k, axis=1)[:, -k]
        if len(candidates.ids) >= k
        else np.full(len(heaps), -np.inf)
    )
    for row, heap in enumerate(heaps):
        threshold = (
            max(kth_lower[row], heap[0][0]) if len(heap) == k else kth_lower[row]
        )
        rescore_rows = np.flatnonzero((upper[row] >= threshold) & non_self_mask[row])
        scores = queries.cosines(row, candidates, rescore_rows)
        ids = candidates.ids[rescore_rows]
        # All duplicates of a close vector pass the threshold, but only the tile's top k can stay on the heap.
        top_k = np.lexsort((ids, -scores))[:k]
        for entry in zip(scores[top_k].tolist(), (~ids[top_k]).tolist()):
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)


def _valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        df.select(F.col("vec_id").cast("bigint"), "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _to_quantised_block(table: pa.Table) -> QuantisedBlock:
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return QuantisedBlock.of(
        table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)
    )
