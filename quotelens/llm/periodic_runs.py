"""Stretches of a text that repeat themselves: the same few words over and over.

A run has a smallest period q: words q apart are identical. All runs of a text
are found from its suffixes. Classes of suffixes that begin alike are united in
the order of falling common prefix (as Kruskal's algorithm unites trees by edge
weight), each class keeping its positions in order. When uniting makes two
positions neighbours, and they are no further apart than their common prefix is
long, the text between them repeats: they seed a run of that period. Most texts
have no run, which a count of word triples shows without sorting suffixes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def suffixes_in_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the suffixes in order, and the common prefix of each with the next.

    Ranks of stretches of 1, 2, 4, ... words come from pairs of shorter ones.
    """
    size = len(codes)
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max() + 1 < size:
        rank, width = ranks[-1], 1 << (len(ranks) - 1)
        following = np.zeros(size, np.int64)
        following[: size - width] = rank[width:] + 1
        ranks.append(np.unique(rank * (size + 1) + following, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(size - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], -1)  # the end of the text equals nothing
        same = rank[left] == rank[right]
        for at in (left, right, common):
            at[same] += 1 << level
    return order, common


def _unite(small: list[int], large: list[int]) -> list[tuple[int, int]]:
    """Move the positions of ``small`` into ``large``; pairs that are neighbours now and weren't before."""
    found, at, last = [], 0, len(small) - 1
    for n, x in enumerate(small):
        at = bisect_left(large, x, at)
        if at and (not n or small[n - 1] < large[at - 1]):
            found.append((large[at - 1], x))
        if at < len(large) and (n == last or small[n + 1] > large[at]):
            found.append((x, large[at]))
    if last:
        large += small
        large.sort()  # merges two sorted stretches
    else:
        large.insert(at, small[0])
    return found


def runs_of(codes: np.ndarray, exponent: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs at least ``exponent`` periods and ``shortest`` words long."""
    if len(codes) < 2:
        return []
    order, common = suffixes_in_order(codes)
    least = min(max(shortest, exponent * q) - q for q in range(1, shortest + 1))
    merges = np.flatnonzero(common >= least)
    merges = merges[np.argsort(-common[merges], kind="stable")]
    root, members, runs = {}, {}, []

    def class_of(x: int) -> int:
        while x in root:
            above = root[x]
            if above in root:
                root[x] = root[above]
            x = above
        return x

    for left, right, level in zip(order[merges].tolist(), order[merges + 1].tolist(), common[merges].tolist()):
        large, small = class_of(left), class_of(right)
        into, moved = members.setdefault(large, [large]), members.setdefault(small, [small])
        if len(into) < len(moved):
            large, small, into, moved = small, large, moved, into
        root[small] = large
        del members[small]
        for first, second in _unite(moved, into):
            period = second - first
            if period * (exponent - 1) <= level and period + level >= shortest:
                if not first or codes[first - 1] != codes[second - 1]:  # else it began earlier
                    runs.append((first, period + level, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repetitive(codes: np.ndarray, exponent: int, shortest: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) outside which no run can lie: all triples of words in a run come again and again."""
    times = min(exponent - 1, max(shortest, exponent) - 2)
    if times < 2 or len(codes) < 3:
        yield 0, len(codes)
        return
    words = int(codes.max()) + 1
    pairs = np.unique(codes[:-1].astype(np.int64) * words + codes[1:], return_inverse=True)[1]
    triples, counts = np.unique(pairs[:-1] * words + codes[2:], return_inverse=True, return_counts=True)[1:]
    often = np.concatenate([[False], counts[triples] >= times, [False]])
    bounds = np.flatnonzero(often[1:] != often[:-1])
    for start, end in zip(bounds[::2].tolist(), bounds[1::2].tolist()):
        if end - start + 2 >= shortest:
            yield start, end + 2


def runs_in_words(words: list[bytes], exponent: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """All runs of a text given as its words."""
    number = defaultdict(count().__next__)
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    runs = []
    for start, end in _repetitive(codes, exponent, shortest):
        runs += [(start + at, length, period) for at, length, period in runs_of(codes[start:end], exponent, shortest)]
    return runs


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, one space apart, with only the first period of each run."""
    if not runs:
        return b" ".join(words)
    start, length, period = np.array(runs).T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def periodic_runs(text: Column, exponent: int = 4, shortest: int = 6) -> Column:
    """The runs of each text by start and period, and the text with each run cut to its first period.

    Words are what ASCII white space separates, numbered from 0; letters count as they are. A null,
    empty or blank text has no runs and collapses to an empty one. Runs may overlap: a word goes if
    any run has it after its first period. Memory grows with the longest single text only.
    """

    @F.arrow_udf(RUNS)
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]
        for column in columns:
            offsets, runs, texts = [0], [], []
            for data in column.cast(pa.binary()):
                words = (data.as_py() or b"").split()
                own = runs_in_words(words, exponent, shortest)
                runs += own
                offsets.append(len(runs))
                texts.append(collapsed(words, own))
            parts = zip(*runs) if runs else ([], [], [])
            lists = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], fields=numbers)
            )
            yield pa.StructArray.from_arrays([lists, pa.array(texts, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return found(text)
