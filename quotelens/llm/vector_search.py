"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, each quantised by its own small codebook; a
pair of centroids names a cell, so a few dozen centroids make thousands of
cells. A query looks at cells in order of the summed distance of its halves to
both centroids, which a heap yields one by one, until they hold enough vectors.
Those are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.tables import store, vectors_of, whole_groups
from quotelens.llm.vectors import usable_vectors

#: A cell with more vectors, or more queries that visit it, is split, so that no task gets a large cell whole.
CELL_BLOCK = 4096


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(1)


def codebook(rows: np.ndarray, size: int, rounds: int = 15, seed: int = 7) -> np.ndarray:
    """Centroids of ``rows`` by k-means; fewer than ``size`` if there are fewer distinct rows."""
    distinct = np.unique(rows, axis=0)
    centroids = distinct[np.random.default_rng(seed).permutation(len(distinct))[:size]].copy()
    for _ in range(rounds):
        nearest = squared_distances(rows, centroids).argmin(1)
        counts = np.bincount(nearest, minlength=len(centroids))
        for d in range(rows.shape[1]):
            sums = np.bincount(nearest, rows[:, d], minlength=len(centroids))
            centroids[:, d] = np.where(counts, sums / np.maximum(counts, 1), centroids[:, d])
    return centroids


class MultiIndex:
    """Two codebooks, and the order in which a query visits their cells."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.middle = sample.shape[1] // 2
        self.left = codebook(sample[:, : self.middle], centroids)
        self.right = codebook(sample[:, self.middle :], centroids)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        left = squared_distances(rows[:, : self.middle], self.left).argmin(1)
        return left * len(self.right) + squared_distances(rows[:, self.middle :], self.right).argmin(1)

    def visit(self, query: np.ndarray, held: dict[int, int], enough: int) -> list[int]:
        """Cells by rising summed distance until they hold ``enough`` vectors."""
        left = squared_distances(query[None, : self.middle], self.left)[0]
        right = squared_distances(query[None, self.middle :], self.right)[0]
        by_left, by_right = np.argsort(left), np.argsort(right)
        heap, out, found = [(left[by_left[0]] + right[by_right[0]], 0, 0)], [], 0
        while heap and found < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(by_left[i] * len(self.right) + by_right[j])
            if cell in held:
                out.append(cell)
                found += held[cell]
            if j + 1 < len(right):
                heapq.heappush(heap, (left[by_left[i]] + right[by_right[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (left[by_left[i + 1]] + right[by_right[0]], i + 1, 0))
        return out


def met_in_cells(indexed: DataFrame, asking: DataFrame, held: dict[int, int]) -> DataFrame:
    """Deal entries and queries so that each query meets each entry of its cells in one block.

    ``indexed`` has vec_id, embedding and cell, ``asking`` vec_id, embedding and the cells to visit,
    ``held`` the entries of each cell. Both sides of a cell are split by a hash of vec_id; every pair
    of parts is a block of about ``CELL_BLOCK`` entries and as many queries.
    """
    visits = asking.select("vec_id", "embedding", F.explode("cells").alias("cell"))
    visited = {r["cell"]: r["count"] for r in visits.groupBy("cell").count().collect()}  # no more than cells
    parts = [(c, -(-held[c] // CELL_BLOCK), -(-n // CELL_BLOCK)) for c, n in visited.items()]
    parts = F.broadcast(indexed.sparkSession.createDataFrame(parts, "cell int, entry_parts int, query_parts int"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), count)
    entries = indexed.join(parts, "cell").select("cell", "vec_id", "embedding", F.lit(False).alias("asks"), own("entry_parts").alias("e"), every("query_parts").alias("q"))
    queries = visits.join(parts, "cell").select("cell", "vec_id", "embedding", F.lit(True).alias("asks"), every("entry_parts").alias("e"), own("query_parts").alias("q"))
    block = F.shiftleft(F.col("cell").cast("long"), 40) + F.shiftleft(F.col("e").cast("long"), 20) + F.col("q")
    return entries.unionByName(queries).select(block.alias("block"), "asks", "vec_id", "embedding")


def nearest_vectors(
    vectors: DataFrame, is_query, neighbours: int = 10, centroids: int = 32, share: float = 0.5, least: int = 2000, sample: int = 20_000
) -> DataFrame:
    """The ``neighbours`` nearest other rows of each row for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding; unusable vectors take no part. The codebooks are fitted
    on up to ``sample`` rows, the index holds every row. A query's cells hold at least ``least``
    vectors and ``share`` of all; vectors without structure need a large share for a good recall. Returns query_id, rank (from 1), vec_id and score, the Euclidean
    distance in double precision; ties go to the smaller vec_id. No usable vectors: no rows.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    usable = usable_vectors(vectors)
    picked = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()
    if not picked.num_rows:
        return spark.createDataFrame([], schema)
    index = spark.sparkContext.broadcast(MultiIndex(vectors_of(picked["embedding"]), centroids))

    @F.arrow_udf("int")
    def cell_of(column: pa.Array) -> pa.Array:
        return pa.array(index.value.cells(vectors_of(column)), pa.int32())

    indexed = store(usable.withColumn("cell", cell_of("embedding")), "multi-index")
    sizes = indexed.groupBy("cell").count()
    held = {r["cell"]: r["count"] for r in sizes.collect()}  # at most centroids squared
    enough = max(least, int(share * sum(held.values())))

    @F.arrow_udf("array<int>")
    def cells_to_visit(column: pa.Array) -> pa.Array:
        return pa.array([index.value.visit(q, held, enough) for q in vectors_of(column)], pa.list_(pa.int32()))

    asking = store(indexed.filter(is_query).select("vec_id", "embedding", cells_to_visit("embedding").alias("cells")), "visits")

    def rank_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            ids, asks, rows = table["vec_id"].to_numpy(), table["asks"].to_numpy(), vectors_of(table["embedding"])
            found = [(ids[:0], ids[:0], np.zeros(0))]
            for a, b in zip(bounds[:-1], bounds[1:]):
                entry, query = a + np.flatnonzero(~asks[a:b]), a + np.flatnonzero(asks[a:b])
                entry = entry[np.argsort(ids[entry], kind="stable")]  # so that ties go to smaller ids
                step = max(1, 2_000_000 // max(1, rows[entry].size))
                for q in (query[i : i + step] for i in range(0, len(query), step)):
                    distance = np.sqrt(((rows[q][:, None] - rows[entry][None]) ** 2).sum(2))
                    distance[ids[q][:, None] == ids[entry][None]] = np.inf
                    best = np.argsort(distance, axis=1, kind="stable")[:, :neighbours]
                    score = np.take_along_axis(distance, best, axis=1)
                    near = np.isfinite(score)
                    found.append((np.repeat(ids[q], near.sum(1)), ids[entry][best][near], score[near]))
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    dealt = met_in_cells(indexed, asking, held).repartition("block").sortWithinPartitions("block")
    found = dealt.mapInArrow(rank_block, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
