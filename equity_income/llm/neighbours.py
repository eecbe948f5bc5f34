"""Nearest neighbours by inner product, searched in a forest of random-projection trees.

Each tree cuts the space level by level along random directions, at medians
of a sample, and every vector goes to one leaf of each tree.  A query visits
leaves of all trees from one queue, closest first, and its products with the
vectors of these leaves are worked out exactly, leaf by leaf in parallel.
How many leaves a query visits is measured against exact neighbours of a few
queries, so the share of neighbours found holds for easy and hard data.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from equity_income.llm.vectors import commonest_length, is_complete, matrix

#: Vectors of a full leaf, and the most that one task compares at once.
LEAF_ROWS = 4096
#: Expected number of vectors in the sample that the trees are cut by.
SAMPLE_ROWS = 20_000
#: Expected number of queries that are also searched exactly, to find how many leaves to visit.
TRIAL_QUERIES = 250
#: Queries compared at once, which bounds the size of a product matrix.
QUERIES_AT_ONCE = 256


@dataclass
class Forest:
    """Directions (tree, width, level) and, for every node of a level, the value at which it is cut."""

    directions: np.ndarray
    cuts: np.ndarray
    reach: float

    @property
    def trees(self) -> int:
        return len(self.directions)

    @property
    def depth(self) -> int:
        return self.directions.shape[2]

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """Vectors with one more value that gives all the same length, so that the largest product is also the closest point."""
        rest = np.sqrt(np.maximum(self.reach**2 - np.einsum("ij,ij->i", rows, rows), 0))
        return np.hstack([rows, rest[:, None]])

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree."""
        lifted, found = self.lift(rows), []
        for directions, cuts in zip(self.directions, self.cuts):
            along, node = lifted @ directions, np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                node = 2 * node + (along[:, level] > cuts[level, node])
            found.append(node)
        return np.stack(found, axis=1)

    def visits(self, query: np.ndarray, most: int) -> list[tuple[int, int]]:
        """The ``most`` leaves, as tree and leaf, that are closest to a query; all trees share one queue."""
        along = np.append(query, 0.0) @ self.directions
        queue, order = [(0.0, tree, 0, 0) for tree in range(self.trees)], []
        while queue and len(order) < most:
            distance, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                gap = along[tree, level] - self.cuts[tree, level, node]
                near = 2 * node + int(gap > 0)
                heapq.heappush(queue, (distance + gap * gap, tree, level + 1, near ^ 1))
                level, node = level + 1, near
            order.append((tree, node))
        return order


def grow_forest(sample: np.ndarray, reach: float, trees: int, depth: int, seed: int) -> Forest:
    """Trees of ``depth`` levels with orthogonal random directions, cut at the medians of the distinct vectors of a sample."""
    rng, width = np.random.default_rng(seed), sample.shape[1] + 1
    depth = min(depth, width)
    directions = np.stack([np.linalg.qr(rng.normal(size=(width, width)))[0][:, :depth] for _ in range(trees)])
    forest = Forest(directions, np.zeros((trees, depth, 1 << depth)), reach)
    lifted = forest.lift(np.unique(sample, axis=0))
    for tree in range(trees):
        along, node = lifted @ directions[tree], np.zeros(len(lifted), np.int64)
        for level in range(depth):
            for members in np.split(np.argsort(node, kind="stable"), np.cumsum(np.bincount(node, minlength=1 << level))[:-1]):
                if len(members):
                    forest.cuts[tree, level, node[members[0]]] = np.median(along[members, level])
            node = 2 * node + (along[:, level] > forest.cuts[tree, level, node])
    return forest


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` rows with the largest inner product, as positions of query and row, and products.

    A query is never its own neighbour, and ties go to the smaller id.  The
    products returned are summed in the same order for every pair, so equal
    vectors get equal products.
    """
    if not len(queries) or not len(rows):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    order = np.argsort(ids, kind="stable")
    sorted_ids, sorted_rows, found = ids[order], rows[order], []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some, own = queries[start : start + QUERIES_AT_ONCE], query_ids[start : start + QUERIES_AT_ONCE]
        rough = some @ sorted_rows.T
        rough = np.round(rough, 12 - int(np.ceil(np.log10(max(np.abs(rough).max(), 1e-200)))))
        rough[own[:, None] == sorted_ids[None, :]] = -np.inf
        if rough.shape[1] > k:
            least = np.partition(rough, -k, axis=1)[:, -k][:, None]
            above, ties = rough > least, rough == least
            chosen = above | (ties & (np.cumsum(ties, axis=1) <= k - above.sum(axis=1, keepdims=True)))
        else:
            chosen = np.ones(rough.shape, bool)
        q, r = np.nonzero(chosen & (rough > -np.inf))
        found.append((q + start, order[r], (some[q] * sorted_rows[r]).sum(axis=1)))
    return tuple(np.concatenate(part) for part in zip(*found))


def best_of(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their ranks; a pair found in several leaves counts once."""
    once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def leaves_to_visit(rows: DataFrame, forest: Forest, trial: tuple[np.ndarray, np.ndarray], k: int, recall: float) -> int:
    """The fewest leaves per query that hold the share ``recall`` of the exact neighbours of the trial queries."""
    trial_ids, trial_rows = trial
    width = trial_rows.shape[1]

    def search(batches):
        for batch in batches:
            x, ids = matrix(batch.column("v"), width), batch.column("id").to_numpy()
            q, r, score = nearest(trial_rows, trial_ids, x, ids, k)
            yield pa.RecordBatch.from_pydict({"query_id": trial_ids[q], "vec_id": ids[r], "score": score, "leaves": list(forest.leaves(x)[r])})

    pairs = rows.mapInArrow(search, "query_id long, vec_id long, score double, leaves array<long>")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    exact = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "leaves").collect()
    everything = forest.trees << forest.depth
    turns = {i: {leaf: n for n, leaf in enumerate(forest.visits(x, everything), 1)} for i, x in zip(trial_ids.tolist(), trial_rows)}
    needed = sorted(min(turns[r["query_id"]][leaf] for leaf in enumerate(r["leaves"])) for r in exact)
    return needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1] if needed else everything


def search_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 2, recall: float = 0.95, leaf_rows: int = LEAF_ROWS, seed: int = 1) -> DataFrame:
    """The ``k`` nearest vectors of every query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks queries,
    and every vector but the query's own is a candidate.  Nearest is the
    largest inner product in double precision, ties go to the smaller id.
    The trees are cut by a sample of about ``SAMPLE_ROWS`` vectors, but every
    vector is in a leaf.  Up to ``leaf_rows`` vectors the search is exact.

    Vectors that are null, zero or hold null or non-finite values take no
    part, nor do rows without id and vectors of another length than most.
    Of rows with one id the nearest counts.  An empty table gives no rows.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    usable = usable.where(is_complete("v") & F.exists("v", lambda x: x != 0) & F.col("id").isNotNull())
    width, n = commonest_length(usable, "v")
    result = "query_id long, rank int, vec_id long, score double"
    if n == 0:
        return vectors.sparkSession.createDataFrame([], result)
    usable = usable.where(F.size("v") == width)
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest, queries = usable.agg(F.max(squares), F.count_if("is_query")).first()
    reach = float(np.sqrt(longest))

    def drawn(rows: DataFrame, of: int, expected: int) -> tuple[np.ndarray, np.ndarray]:
        some = rows.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(of, 1))) < expected).select("id", "v").toArrow()
        return some.column("id").to_numpy(), matrix(some.column("v").combine_chunks(), width)

    depth = max(0, min(int(np.ceil(np.log2(n / leaf_rows))), int(np.log2(SAMPLE_ROWS / 8))))
    forest = grow_forest(drawn(usable, n, SAMPLE_ROWS)[1], reach, trees if depth else 1, depth, seed)
    visits = leaves_to_visit(usable, forest, drawn(usable.where("is_query"), queries, TRIAL_QUERIES), k, recall) if depth else 1

    def to_leaves(batches):
        for batch in batches:
            leaves = forest.leaves(matrix(batch.column("v"), width))
            codes = leaves + (np.arange(forest.trees) << forest.depth)
            yield pa.RecordBatch.from_arrays([pa.array(list(codes)), batch.column("id"), batch.column("v")], names=["leaf", "id", "v"])

    def to_visits(batches):
        for batch in batches:
            codes = [[(tree << forest.depth) + leaf for tree, leaf in forest.visits(q, visits)] for q in matrix(batch.column("v"), width)]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.list_(pa.int64())), batch.column("id"), batch.column("v")], names=["leaf", "id", "v"])

    schema = f"leaf array<long>, id long, v {usable.schema['v'].dataType.simpleString()}"
    placed = usable.select("id", "v").mapInArrow(to_leaves, schema).select(F.explode("leaf").alias("leaf"), "id", "v")
    asked = usable.where("is_query").select("id", "v").mapInArrow(to_visits, schema).select(F.explode("leaf").alias("leaf"), "id", "v")

    # A leaf with many copies, or one that many queries visit, is dealt to several tasks.
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / leaf_rows).cast("int").alias(name))

    # One row per leaf, whose number the sample bounds.
    counted = blocks(placed, "row_blocks").join(blocks(asked, "query_blocks"), "leaf")
    sizes = vectors.sparkSession.createDataFrame(counted.collect(), counted.schema)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return rows.join(sizes, "leaf").select("leaf", "id", "v", block, every)

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids, ids = asked["id"].to_numpy(), rows["id"].to_numpy()
        q, r, score = nearest(np.stack(asked["v"]).astype(np.float64), query_ids, np.stack(rows["v"]).astype(np.float64), ids, k)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[r], "score": score})

    keys = ["leaf", "row_blocks", "query_blocks"]
    mine, theirs = dealt(asked, "query_blocks", "row_blocks"), dealt(placed, "row_blocks", "query_blocks")
    pairs = mine.groupBy(*keys).cogroup(theirs.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    return best_of(pairs, k).select("query_id", "rank", "vec_id", "score")
