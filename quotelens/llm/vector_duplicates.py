"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms) and
hashed to the corner of the cross-polytope it points at: the largest coordinate
and its sign. Two rotations make one bucket, and each table adds, besides the
best corners, the next best ones, so near vectors rarely miss each other. Only
vectors that share a bucket are compared, by their exact cosine. A bucket with
many vectors is dealt out as pairs of blocks, and only sums and a spanning set
of links leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.components import local_components, with_components
from quotelens.llm.tables import met_in_blocks, store, vectors_of, whole_groups
from quotelens.llm.vectors import usable_vectors

BLOCK = 1024


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
        half *= 2
    return rows / np.sqrt(width)


class CrossPolytopes:
    """Bucket numbers of vectors: ``tables`` times ``probes`` each, all different."""

    def __init__(self, dimension: int, tables: int, probes: int, seed: int = 11):
        self.width = 1 << max(0, dimension - 1).bit_length()
        self.probes = probes
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 2, 3, self.width))

    def _corners(self, rows: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's best corners in a rotation, and how much shorter they are than the best."""
        for s in signs:
            rows = hadamard(rows * s)
        best = np.argsort(-np.abs(rows), axis=1, kind="stable")[:, : self.probes]
        value = np.take_along_axis(rows, best, axis=1)
        return 2 * best + (value < 0), np.abs(value[:, :1]) - np.abs(value)

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(rows), self.width))
        padded[:, : rows.shape[1]] = rows
        out = []
        for table, (one, two) in enumerate(self.signs):
            (a, loss_a), (b, loss_b) = self._corners(padded, one), self._corners(padded, two)
            loss = (loss_a[:, :, None] + loss_b[:, None, :]).reshape(len(rows), -1)
            pairs = (a[:, :, None] * 2 * self.width + b[:, None, :]).reshape(len(rows), -1)
            chosen = np.argsort(loss, axis=1, kind="stable")[:, : self.probes]
            out.append(np.take_along_axis(pairs, chosen, axis=1) + table * 4 * self.width**2)
        return np.concatenate(out, axis=1).astype(np.int64)


def linked_vectors(vectors: DataFrame, cosine: float = 0.9, tables: int = 10, probes: int = 3) -> DataFrame:
    """Links of every vector and the group it belongs to.

    ``vectors`` has vec_id and embedding. Vectors link if their cosine in double precision is at
    least ``cosine``; unusable ones link with nothing. Returns vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id reachable) and kept (is it its own).
    A vector that is in the table several times links with its copies but is returned once.
    """
    nodes = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).filter("vec_id is not null").distinct()
    usable = store(usable_vectors(vectors), "usable")
    first = usable.select(F.size("embedding").alias("size")).head()
    hashing = CrossPolytopes(first["size"] if first else 1, tables, probes)

    def unit(column) -> np.ndarray:
        rows = vectors_of(column)
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no overflow in the squares
        return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))

    @F.arrow_udf("array<bigint>")
    def buckets_of(column: pa.Array) -> pa.Array:
        found = hashing.buckets(unit(column)) if len(column) else np.zeros((0, tables * probes), np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * tables * probes, pa.int32()), pa.array(found.ravel()))

    hashed = store(usable.select("vec_id", "embedding", F.explode(buckets_of("embedding")).alias("bucket")).select("vec_id", "bucket"), "buckets")
    met = met_in_blocks(hashed, "bucket", "vec_id", BLOCK)
    met = met.join(usable, "vec_id").repartition("place").sortWithinPartitions("place", "vec_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "place"):
            ids, bucket, own, low, high = (table[c].to_numpy() for c in ("vec_id", "bucket", "own", "low", "high"))
            rows, found = unit(table["embedding"]), [(ids[:0],) * 3]
            for a, b in zip(bounds[:-1], bounds[1:]):
                linked = rows[a:b] @ rows[a:b].T >= cosine
                np.fill_diagonal(linked, False)
                if low[a] != high[a]:  # pairs within one block have a place of their own
                    linked &= own[a:b, None] != own[None, a:b]
                some = np.flatnonzero(linked.any(axis=1))
                if not len(some):
                    continue
                linked, at = linked[np.ix_(some, some)], a + some
                group = local_components(linked)
                keys = hashing.buckets(rows[at])
                first_met = np.full(linked.shape, np.iinfo(np.int64).max)
                for column in keys.T:  # a pair counts in the smallest bucket that both are in
                    shared = (keys[:, None, :] == column[None, :, None]).any(axis=2)
                    np.minimum(first_met, np.where(shared, column[None, :], first_met), out=first_met)
                links = (linked & (first_met == bucket[a])).sum(axis=1)
                found.append((ids[at], links, ids[at][group]))
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["vec_id", "links", "reached"])

    links = store(met.mapInArrow(compare, "vec_id long, links long, reached long"), "links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    counted = nodes.join(counts, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    return with_components(counted, "vec_id", links.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
