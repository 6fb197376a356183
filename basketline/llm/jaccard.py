"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes are assigned to buckets (neighbourhoods) so that every similar pair shares at least one. This
   replaces the upper levels of a global R-tree, whose bounding boxes would overlap too much for pruning.
3. Each bucket is split into tiles of bounded size. Within a tile, an R-tree bounds the intersection size
   by the sum of element-wise minima, and the remaining candidate pairs are verified on their shingles.

There are no false negatives, and no duplicate group is collected into a single task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.llm.components import connected_components
from basketline.llm.count_tree import CountTree, count_vectors
from basketline.llm.documents import (
    document_key,
    filter_by_decisions,
    document_sort_key,
)
from basketline.llm.shingles import SIZE_CLASSES, ShingleSimilarity
from basketline.llm.skew import settle, with_totals
from basketline.llm.workers import map_texts
from basketline.operators.groups import materialize_lookup
from basketline.operators.sieve import bloom_filter_join
from basketline.scratch import materialize_and_clean_up

DEFAULT_BLOCK_SETS = 256

# When sizing blocks, a set with more shingles than this counts as multiple sets.
_TYPICAL_SHINGLE_COUNT = 4096


def similarity_components(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_sets: int = DEFAULT_BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` for each row.

    Documents are grouped into connected components by full-text similarity. A component's id is its
    smallest document id (nulls last), and exactly one row with that id is ``kept``. Duplicate rows match
    like any other duplicates, but each row whose text is null or has no words is a singleton component.
    Other columns are ignored, and empty input gives an empty result.
    """
    return materialize_and_clean_up(
        docs.sparkSession,
        lambda: JaccardJoin(docs, similarity, block_sets).components(),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`similarity_components` keeps, preserving the schema."""
    return filter_by_decisions(docs, similarity_components(docs, similarity))


class JaccardJoin:
    """Similarity self-join of ``docs``. Each tile holds about two blocks of ``block_sets`` shingle sets.

    ``members`` holds each document's ``key``, ``n_shingles`` and ``node``.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: ShingleSimilarity = ShingleSimilarity(),
        block_sets: int = DEFAULT_BLOCK_SETS,
    ):
        self._similarity = similarity
        self._block_sets = block_sets
        texts = docs.select(document_key().alias("key"), "text")
        sketches = map_texts(
            texts,
            similarity.sketches,
            "n_shingles BIGINT, digest BINARY, cells ARRAY<BIGINT>",
        )
        sketches = settle(sketches.withColumn("row", F.monotonically_increasing_id()))
        node = (
            F.when(F.col("n_shingles") > 0, F.col("first_row"))
            .otherwise(F.col("row"))
            .alias("node")
        )
        with_first_row = with_totals(
            sketches, ["digest"], "row", first_row=(F.min, "row")
        )
        self.members = settle(with_first_row.select("row", "key", "n_shingles", node))
        self._places = settle(self._neighbourhoods(sketches))
        self._sets = settle(self._placed_sets(texts))

    def links(self) -> DataFrame:
        """Return all edges between similar nodes, directed from the larger ``node`` to the smaller ``parent``.

        The edge count is quadratic in a cluster of distinct but similar texts; :meth:`components` avoids that cost.
        """
        assignments = self._places.withColumns(
            {"label": F.col("node"), "probe_blocks": F.col("blocks")}
        )
        return self._search(
            _build_tiles(assignments, assignments), _Tile.all_links
        ).distinct()

    def components(self) -> DataFrame:
        """Compute the connected components described in :func:`similarity_components`.

        The first pass compares each set only within two blocks of its bucket. That resolves small buckets
        and connects most of a large one. The second pass compares the remaining sets against all blocks.
        """
        block = F.explode(
            F.array_distinct(F.array(_block_id("blocks", 0), _block_id("blocks", 1)))
        )
        diagonal_tiles = self._places.withColumn("across", block).withColumns(
            {
                "down": F.col("across"),
                "label": F.col("node"),
                "probe": F.lit(True),
                "indexed": F.lit(True),
            }
        )
        parents = connected_components(
            self._search(diagonal_tiles, _Tile.spanning_links)
        )
        unresolved = settle(self._unsettled(parents))
        if not unresolved.isEmpty():
            non_core_nodes = unresolved.filter(F.col("label") != F.col("core"))
            extra_edges = self._search(
                _build_tiles(non_core_nodes, unresolved), _Tile.spanning_links
            )
            parents = connected_components(parents.unionByName(extra_edges))

        row_key = F.struct(
            document_sort_key(F.col("key.doc_id")).alias("rank"), "key", "row"
        )
        grouped = with_totals(
            _with_component_labels(self.members, parents),
            ["label"],
            "row",
            first=(F.min, row_key),
            component_size=(F.sum, F.lit(1)),
        )
        component_id = F.col("first.key.doc_id").alias("component_id")
        is_kept = (row_key == F.col("first")).alias("kept")
        return grouped.select(
            "key.doc_id", "key", "n_shingles", component_id, "component_size", is_kept
        )

    def _neighbourhoods(self, sketches: DataFrame) -> DataFrame:
        """Return one row per node and bucket. A bucket groups all cells with the same smallest node, the ``leader``.

        Each node skips its most frequent cells, which are the ones dominated by boilerplate.
        """
        duplicates = self.members.filter(F.col("row") != F.col("node")).select("row")
        deduplicated = bloom_filter_join(
            sketches.select("row", "cells"), duplicates, ["row"], "left_anti"
        )
        cells = deduplicated.select(
            F.col("row").alias("node"), F.explode("cells").alias("cell")
        )
        shared_cells = settle(
            cells.groupBy("cell")
            .agg(F.count("*").alias("crowd"), F.min("node").alias("leader"))
            .filter(F.col("crowd") > 1)
        )
        size_class = F.col("cell").bitwiseAND(SIZE_CLASSES - 1).cast("int")
        skip_count = F.get(
            F.lit([self._similarity.spare_cells(i) for i in range(SIZE_CLASSES)]),
            size_class,
        )
        frequency_window = Window.partitionBy("node", size_class).orderBy(
            F.desc("crowd"), "cell"
        )
        load = F.ceil(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT).alias("load")
        assignments = settle(
            cells.join(shared_cells, "cell")
            .repartition("node")
            .withColumn("needed", F.row_number().over(frequency_window) > skip_count)
            .filter("needed")
            .select("node", "leader")
            .distinct()
            .join(self.members.select(F.col("row").alias("node"), "key", load), "node")
        )
        with_sizes = with_totals(
            assignments,
            ["leader"],
            "node",
            nodes=(F.sum, F.lit(1)),
            total=(F.sum, "load"),
        )
        return with_sizes.filter(F.col("nodes") > 1).select(
            *assignments.columns, self._blocks(F.col("total")).alias("blocks")
        )

    def _placed_sets(self, texts: DataFrame) -> DataFrame:
        """Return the ``shingles`` of nodes assigned to a bucket. Rehashing these is cheaper than storing all sets."""
        similarity = self._similarity

        def hash_shingles(text_batch: pa.Array) -> tuple[list[bytes]]:
            return ([hashes.tobytes() for hashes in similarity.sets(text_batch)],)

        node_keys = settle(self._places.select("key", "node").distinct())
        node_texts = bloom_filter_join(texts, node_keys, ["key"]).select("node", "text")
        return map_texts(node_texts, hash_shingles, "shingles BINARY").dropDuplicates(
            ["node"]
        )

    def _unsettled(self, parents: DataFrame) -> DataFrame:
        """Return the assignments of multi-block buckets with several components; ``core`` labels the largest one."""
        labelled = _with_component_labels(
            self._places.filter(F.col("blocks") > 1), parents
        )
        cores = (
            labelled.groupBy("leader", "label")
            .agg(F.sum("load").alias("load"))
            .groupBy("leader")
            .agg(
                F.max_by("label", F.struct("load", "label")).alias("core"),
                self._blocks(F.sum("load") - F.max("load")).alias("probe_blocks"),
            )
        )
        return labelled.join(
            materialize_lookup(cores.filter(F.col("probe_blocks") > 0)), "leader"
        )

    def _search(
        self,
        tiles: DataFrame,
        find_edges: Callable[["_Tile"], Iterator[tuple[int, int]]],
    ) -> DataFrame:
        similarity = self._similarity

        def search_tile(rows: pa.Table) -> pa.Table:
            edges = np.array(
                list(find_edges(_Tile(rows, similarity))), np.int64
            ).reshape(-1, 2)
            return pa.table({"node": edges[:, 0], "parent": edges[:, 1]})

        return (
            tiles.select(
                "leader", "down", "across", "node", "label", "probe", "indexed"
            )
            .join(self._sets, "node")
            .groupBy("leader", "down", "across")
            .applyInArrow(search_tile, "node BIGINT, parent BIGINT")
        )

    def _blocks(self, load: Column) -> Column:
        return F.ceil(load / self._block_sets)


class _Tile:
    """Matches ``probe`` shingle sets against ``indexed`` ones. Sets with the same ``label`` are already connected."""

    def __init__(self, rows: pa.Table, similarity: ShingleSimilarity):
        self._similarity = similarity
        self._sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in rows["shingles"].to_pylist()
        ]
        self._labels, self._probe, self._indexed = (
            rows[name].to_numpy() for name in ("label", "probe", "indexed")
        )

    def all_links(self) -> Iterator[tuple[int, int]]:
        for probe, candidates in self._survivors():
            for candidate in candidates[self._labels[candidates] < self._labels[probe]]:
                if self._links(probe, candidate):
                    yield self._labels[probe], self._labels[candidate]

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Yield an edge from each label to the smallest in its component. Already connected sets are not compared."""
        roots = self._labels.copy()
        for probe, candidates in self._survivors():
            is_unchecked = (candidates < probe) | ~self._probe[candidates]
            for candidate in candidates[
                is_unchecked & (roots[candidates] != roots[probe])
            ]:
                low, high = sorted((roots[probe], roots[candidate]))
                if low != high and self._links(probe, candidate):
                    roots[roots == high] = low
        yield from {
            (label, root) for label, root in zip(self._labels, roots) if label != root
        }

    def _survivors(self) -> Iterator[tuple[int, np.ndarray]]:
        if self._indexed.any():
            tree = CountTree(count_vectors(self._sets), np.flatnonzero(self._indexed))
            yield from tree.search(
                np.flatnonzero(self._probe), self._similarity.percent
            )

    def _links(self, left: int, right: int) -> bool:
        return self._similarity.links(self._sets[left], self._sets[right])


def _build_tiles(probes: DataFrame, indexed: DataFrame) -> DataFrame:
    """Replicate rows so that each block of ``probes`` is paired with each block of ``indexed`` in the same bucket."""

    def explode_block_ids(num_blocks_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(num_blocks_col) - 1))

    left = probes.withColumn("across", explode_block_ids("blocks")).withColumn(
        "down", _block_id("probe_blocks")
    )
    right = indexed.withColumn("down", explode_block_ids("probe_blocks")).withColumn(
        "across", _block_id("blocks")
    )
    tiles = left.withColumn("probe", F.lit(True)).unionByName(
        right.withColumn("probe", F.lit(False))
    )
    return tiles.withColumn("indexed", ~F.col("probe"))


def _block_id(num_blocks_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "leader", "node"), num_blocks_col)


def _with_component_labels(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    return (
        nodes.join(parents, "node", "left")
        .withColumn("label", F.coalesce("parent", "node"))
        .drop("parent")
    )
