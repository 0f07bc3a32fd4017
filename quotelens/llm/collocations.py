"""Phrases whose words come together more often than apart.

Every phrase of up to three words is counted first. The counts that matter, a
small part of the corpus, are then laid out as two streams: in prefix order,
where a phrase follows the shorter ones that it begins with, and in suffix
order, where it follows those that it ends with. One pass along each stream
gives every phrase the counts of its parts and of its longest extension, so no
part is looked up; the two streams meet again in a merge join.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.tables import store

#: Words counted together before partial counts leave a task.
CHUNK_WORDS = 2_000_000
#: A hot word's phrases are dealt into so many parts of a stream.
PARTS = 8
BREAKS = b".,;:!?\n\x0b\x0c\r"
FOLDED = bytes.maketrans(string.ascii_uppercase.encode() + BREAKS + b"\t", string.ascii_lowercase.encode() + b"\n" * len(BREAKS) + b" ")
NOTHING, BREAK = 0, 1
#: Multipliers that mix two words' checksums; their sum stays within 64 bits.
FIRST, SECOND = 0x2545F491, 0x1B873593
LARGEST_FILTER = 1 << 27


class WordStream:
    """Texts as word numbers, with BREAK between pieces."""

    def __init__(self):
        self.number = defaultdict(count().__next__)
        self.number[b""], self.number[b"\n"]  # NOTHING and BREAK
        self.parts: list[np.ndarray] = []

    def add(self, text: bytes, block: int = 1 << 22) -> int:
        """Add a text, block by block, and return how many numbers it gave."""
        text, at, added = text.translate(FOLDED) + b"\n", 0, 0
        while at < len(text):
            end = text.find(b" ", at + block) if len(text) - at > block else -1
            end = len(text) if end < 0 else end
            tokens = text[at:end].replace(b"\n", b" \n ").split(b" ")
            codes = np.fromiter(map(self.number.__getitem__, tokens), np.int64, len(tokens))
            self.parts.append(codes[codes != NOTHING])
            at, added = end, added + len(self.parts[-1])
        return added

    def words(self) -> tuple[np.ndarray, pa.Array]:
        """The numbers in order, and the words that they stand for."""
        return np.concatenate(self.parts), pa.array(list(self.number), pa.binary())


def _counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(codes, return_counts=True)


def short_phrases(codes: np.ndarray, words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of one and two words with their counts; the number of all words under an empty phrase."""
    yield pa.array([b""], pa.binary()), np.array([np.count_nonzero(codes != BREAK)])
    single, times = _counted(codes[codes != BREAK])
    yield words.take(pa.array(single)), times
    both = (codes[:-1] != BREAK) & (codes[1:] != BREAK)
    pairs, times = _counted(codes[:-1][both] * len(words) + codes[1:][both])
    first, second = np.divmod(pairs, len(words))
    yield pc.binary_join_element_wise(words.take(pa.array(first)), words.take(pa.array(second)), b" "), times


def long_phrases(codes: np.ndarray, words: pa.Array, known: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of three words with their counts, where the filter ``known`` has both pairs in them."""
    sums = np.fromiter(map(crc32, words.to_pylist()), np.int64, len(words))[codes]
    place = (sums[:-1] * FIRST + sums[1:] * SECOND) % (8 * len(known))
    pair = (known[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool) & (codes[:-1] != BREAK) & (codes[1:] != BREAK)
    start = np.flatnonzero(pair[:-1] & pair[1:])
    pairs, inverse = np.unique(codes[start] * len(words) + codes[start + 1], return_inverse=True)
    triples, times = _counted(inverse * len(words) + codes[start + 2])
    (first, second), third = np.divmod(pairs[triples // len(words)], len(words)), triples % len(words)
    yield pc.binary_join_element_wise(*(words.take(pa.array(x)) for x in (first, second, third)), b" "), times


def phrase_counts(docs: DataFrame, phrases, *shared) -> DataFrame:
    """Count what ``phrases`` finds in the texts of each language: lang, phrase, times."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams: dict[str, WordStream] = defaultdict(WordStream)

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, stream in streams.items():
                for found, times in phrases(*stream.words(), *(s.value for s in shared)):
                    langs = pa.repeat(lang, len(times))
                    yield pa.RecordBatch.from_arrays([langs, found.cast(pa.string()), pa.array(times, pa.int64())], ["lang", "phrase", "times"])
            streams.clear()

        held = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                held += streams[lang].add(text.as_py() or b"")
                if held >= CHUNK_WORDS:
                    yield from flushed()
                    held = 0
        yield from flushed()

    partial = docs.mapInArrow(counted, "lang string, phrase string, times long")
    return partial.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for each pair of words in ``pairs`` (phrase), so that most others can be told from them.

    At most 16 MB, however many pairs there are: a fuller filter lets more phrases through to be counted.
    """
    bits = min(LARGEST_FILTER, 1 << max(10, (16 * pairs.count()).bit_length()))
    first, second = (F.crc32(F.split("phrase", " ")[i]) for i in (0, 1))
    place = (first * FIRST + second * SECOND) % bits
    rows = pairs.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")).toArrow()
    known = np.zeros(bits // 64, "<i8")
    known[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return known.view(np.uint8)


def along_stream(counts: DataFrame, order: list[Column], first: str, first_two: str, extended: str) -> DataFrame:
    """Read ``counts`` with the words in the given order: for each phrase of several words, how often its
    first word and its first two words come in that order, and its most frequent extension.

    Sorted this way a phrase follows all it begins with, so the last shorter ones seen are its own. A
    word's phrases are dealt by their second word; each part begins with a copy of the word's own count.
    """
    a, b, c = order
    part = F.pmod(F.xxhash64("b"), F.lit(PARTS)).cast("int")
    parts = F.when(F.col("b").isNull(), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(part))
    stream = counts.select("lang", "phrase", "times", a.alias("a"), b.alias("b"), c.alias("c")).withColumn("part", F.explode(parts))
    so_far = Window.partitionBy("lang", "a", "part").orderBy("b", "c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alike = Window.partitionBy("lang", "a", "part", "b")
    one, two = F.col("b").isNull(), F.col("b").isNotNull() & F.col("c").isNull()
    read = stream.withColumns(
        {
            first: F.last(F.when(one, F.col("times")), ignorenulls=True).over(so_far),
            first_two: F.last(F.when(two, F.col("times")), ignorenulls=True).over(so_far),
            extended: F.max(F.when(F.col("c").isNotNull(), F.col("times"))).over(alike),
        }
    )
    return read.filter("b is not null").select("lang", "phrase", "times", first, first_two, extended)


def exact_score(times: str, left: str, right: str) -> str:
    """A million times the squared count over the product of the parts' counts, rounded down, beyond 64 bits."""
    wide = "cast({} as decimal(15, 0))".format
    return f"cast(1000000 as decimal(7, 0)) * {wide(times)} * {wide(times)} div ({wide(left)} * {wide(right)})"


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two and three words with their score and the counts (l, r) of the cut that gives it.

    ``counts`` has the phrases of one to three words that come often enough. A phrase goes if half of
    its occurrences or more lie in one longer phrase.
    """
    counts = counts.withColumn("w", F.split("phrase", " "))
    heads = along_stream(counts, [F.get("w", F.lit(i)) for i in range(3)], "head1", "head2", "after")
    tails = along_stream(counts, [F.try_element_at("w", F.lit(-1 - i)) for i in range(3)], "tail1", "tail2", "before")
    both = heads.hint("merge").join(tails.drop("times"), ["lang", "phrase"]).withColumn("long", F.size(F.split("phrase", " ")) == 3)
    both = both.filter("long or times > 2 * greatest(coalesce(after, 0), coalesce(before, 0))")

    def cut(k: int, left: str, right: str) -> Column:
        return F.struct(F.expr(exact_score("times", left, right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    after_one = F.when(F.col("long"), cut(1, "head1", "tail2")).otherwise(cut(1, "head1", "tail1"))
    weakest = F.least(after_one, F.when(F.col("long"), cut(2, "head2", "tail1")))
    return both.select("lang", "phrase", F.col("times").alias("a"), weakest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_phrases(docs: DataFrame, best: int, least: int = 10) -> DataFrame:
    """The ``best`` phrases of each language in ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased (A to Z only) and never joined over ``.,;:!?`` or a line break. ``a`` is how
    often the phrase comes (``least`` times or more), ``l`` and ``r`` how often the parts left and right
    of its weakest cut do, ``n`` how many words the language has, and the score a million times
    a * a / (l * r), rounded down. Ties go to the more frequent phrase, then to the first in byte order.
    A null language counts as ``und``; null and empty texts have no words, repeated rows count each
    time, and languages without such a phrase give no row.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    often = F.col("times") >= least
    short = store(phrase_counts(docs, short_phrases).filter(often | (F.col("phrase") == "")), "short-phrases")
    totals, counts = short.filter("phrase = ''").select("lang", F.col("times").alias("n")), short.filter("phrase <> ''")
    known = docs.sparkSession.sparkContext.broadcast(pair_filter(counts.filter(F.col("phrase").contains(" "))))
    triples = store(phrase_counts(docs, long_phrases, known).filter(often), "long-phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored_phrases(counts.unionByName(triples)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
