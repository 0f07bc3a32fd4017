"""Text quality by the votes of labelled neighbours in a latent semantic space.

A text's terms are pairs of neighbouring characters (folded into classes, so
that all scripts and languages share them), pairs of real characters where one is
beyond ASCII, words, and words said three times in a row. Real pairs and words are
hashed to a fixed number of terms. The
terms of a bounded sample of labelled texts span a latent space by singular
value decomposition. The sample's vectors, a few thousand short ones, go to
every task; each text is compared with all of them by cosine, block by block,
and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import and_, eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Class 0: white space; 1: digits; 2: capitals; 3: bytes beyond ASCII; small letters and marks have one each.
CLASS = np.zeros(256, np.int64)
_OWN = [b for b in range(33, 127) if not chr(b).isdigit() and not chr(b).isupper()]
CLASS[48:58], CLASS[65:91], CLASS[128:], CLASS[_OWN] = 1, 2, 3, 4 + np.arange(len(_OWN))
CLASSES = 4 + len(_OWN)
#: Terms that words, and pairs of real characters, are hashed to.
HASHED = 2048
WORDS_AT = CLASSES * CLASSES
PAIRS_AT = WORDS_AT + HASHED
TERMS = PAIRS_AT + HASHED + 1
#: A word said a third time in a row weighs as much as so many pairs of characters.
REPEAT_WEIGHT = 8


def term_shares(text: str | None) -> np.ndarray:
    """Square roots of the shares of each term in the whole text; all zero without any term."""
    data = (text or "").encode("utf-8", "replace")
    counts, step = np.zeros(TERMS), 1 << 20
    for at in range(0, len(data), step):
        codes = CLASS[np.frombuffer(data[at : at + step + 1], np.uint8)]
        counts[:WORDS_AT] += np.bincount(codes[:-1] * CLASSES + codes[1:], minlength=WORDS_AT)
    for at in range(0, 0 if data.isascii() else len(text), step):
        codes = np.frombuffer(text[at : at + step + 1].encode("utf-32-le", "replace"), np.uint32)
        beyond = np.flatnonzero((codes[:-1] > 127) | (codes[1:] > 127))
        mixed = (codes[beyond] * np.uint32(0x9E3779B1) + codes[beyond + 1]) * np.uint32(0x85EBCA6B)
        counts[PAIRS_AT:-1] += np.bincount(mixed >> np.uint32(21), minlength=HASHED)
    words = data.split()
    for at in range(0, len(words), step):
        some = words[at : at + step]
        counts[WORDS_AT:PAIRS_AT] += np.bincount(np.fromiter(map(crc32, some), np.uint32, len(some)) % HASHED, minlength=HASHED)
    again = list(map(eq, words, words[1:]))
    counts[-1] = REPEAT_WEIGHT * sum(map(and_, again, again[1:]))
    return np.sqrt(counts / max(counts.sum(), 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class SparseShares:
    """Term shares of a sample of texts, kept without their zeros; a slice gives dense rows."""

    def __init__(self, rows: list[bytes]):
        self.rows = rows

    @staticmethod
    def packed(shares: np.ndarray) -> bytes:
        """The places and values of one text's terms."""
        terms = np.flatnonzero(shares)
        return terms.astype(np.uint16).tobytes() + shares[terms].astype(np.float16).tobytes()

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, part: slice) -> np.ndarray:
        rows = self.rows[part]
        out = np.zeros((len(rows), TERMS), np.float32)
        for n, row in enumerate(rows):
            half = len(row) // 2
            out[n, np.frombuffer(row, np.uint16, half // 2)] = np.frombuffer(row, np.float16, offset=half)
        return out


@dataclass(frozen=True)
class NeighbourVote:
    """Labelled vectors in a latent space, with what turns a text's terms into such a vector."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, shares: np.ndarray | SparseShares, labels: np.ndarray, dimensions: int = 48, neighbours: int = 11, block: int = 256) -> NeighbourVote:
        """Learn the latent space and keep the sample's vectors; labels are 0 or 1.

        The sample is read in blocks of rows, again and again, so only one of them is ever dense.
        """
        blocks = [slice(at, at + block) for at in range(0, len(shares), block)]
        mean = sum((shares[b].sum(axis=0) for b in blocks), np.zeros(TERMS, np.float32)) / np.float32(max(len(shares), 1))
        # the main axes by subspace iteration
        axes, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(TERMS, dimensions + 8)).astype(np.float32))
        for _ in range(6 if blocks else 0):
            turned = np.zeros_like(axes)
            for b in blocks:
                centred = shares[b] - mean
                turned += centred.T @ (centred @ axes)
            axes, _ = np.linalg.qr(turned)
        placed = lambda: np.concatenate([np.zeros((0, axes.shape[1]), np.float32), *((shares[b] - mean) @ axes for b in blocks)])
        _, values, turn = np.linalg.svd(placed(), full_matrices=False)
        axes = axes @ turn[:dimensions][values[:dimensions] > 1e-6].T
        return cls(mean, axes.astype(np.float32), _unit(placed()).astype(np.float32), labels.astype(np.float32), neighbours)

    def scores(self, shares: np.ndarray) -> np.ndarray:
        """Each text's chance of label 1: its neighbours' labels, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(shares), 0.5)
        cosine = _unit((shares - self.mean).astype(np.float32) @ self.axes) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6).astype(np.float64) ** 4
        return np.clip((weights * self.labels[near]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def fit_on_sample(docs: DataFrame, labels: DataFrame, sample: int = 3000, **options) -> NeighbourVote:
    """Fit on at most ``sample`` labelled texts, chosen by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1; others are left out).
    Only the sample's terms come to the driver, without zeros: some kilobytes a text.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    @F.arrow_udf("binary")
    def shares_of(texts: pa.Array) -> pa.Array:
        return pa.array([SparseShares.packed(term_shares(t.as_py())) for t in texts], pa.binary())

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", shares_of("text").alias("shares")).toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    shares = SparseShares(rows["shares"].take(pa.array(order)).to_pylist())
    return NeighbourVote.fit(shares, rows["quality"].to_numpy()[order], **options)


def quality_score(text: Column, model: NeighbourVote, block: int = 256) -> Column:
    """Score (double, 0 to 1) of a text column; null counts as empty."""
    shared = _shared(model)

    @F.arrow_udf("double")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vote = shared.value
        for column in columns:
            parts = [np.zeros(0)]
            for at in range(0, len(column), block):
                parts.append(vote.scores(np.stack([term_shares(t.as_py()) for t in column.slice(at, block)])))
            yield pa.array(np.concatenate(parts), pa.float64())

    return scored(text)


def _shared(model: NeighbourVote):
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(model)
