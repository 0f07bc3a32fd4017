"""Near-duplicate documents by a multi-index join of b-bit MinHash signatures.

A document is its set of word shingles. Its signature keeps 16 bits of each of
35 minimum hashes; two signatures are as far apart as the places in which they
differ. The signature is split into 7 chunks of 5 places. If two signatures
differ in at most 13 places, some chunk differs in at most one (7 chunks with
two errors each would need 14), so each chunk is looked up once for every place
that may be wrong, leaving that place out. Every pair within that distance
shares such a key. Documents whose sets overlap as asked are further apart once
in thousands of cases, and then mostly share a key all the same.

Documents that meet are confirmed on their full shingle sets. Copies are one
document from the start. Within a key all documents are first compared with the
one that meets most others (the original of many variants, say), then with any
other; once they are known to hang together nothing is left to compare, however
many they are. What still isn't connected is compared in full, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.components import components, local_components
from quotelens.llm.tables import met_in_blocks, store, whole_groups

#: Documents compared at once are two blocks at most.
BLOCK = 512

CHUNKS, PLACES = 7, 5
_RANDOM = np.random.default_rng(5)
FACTORS = _RANDOM.integers(1, 1 << 63, CHUNKS * PLACES, np.uint64) | np.uint64(1)
SHIFTS = _RANDOM.integers(0, 1 << 63, CHUNKS * PLACES, np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_set(text: str | None, length: int) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``length`` words; a shorter text is one shingle, an empty one none."""
    words = words_of(text)
    if len(words) < length:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(length))))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingle_hashes(text: str | None, length: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles."""
    words = words_of(text)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - length + 1) if words else 0
    run = np.full(count, min(len(words), length), np.uint64)
    for i in range(min(length, len(words))):
        run = _mixed(run + each[i : i + count])
    return np.unique(run)


def chunk_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys of a signature: each chunk once for each place that may differ."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096, None] * FACTORS + SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    places = (_mixed(least) >> np.uint64(48)).reshape(CHUNKS, PLACES)
    keys = np.empty((CHUNKS, PLACES), np.uint64)
    for wrong in range(PLACES):
        packed = np.zeros(CHUNKS, np.uint64)
        for place in range(PLACES):
            if place != wrong:
                packed = (packed << np.uint64(16)) | places[:, place]
        keys[:, wrong] = packed
    return _mixed(keys.ravel() + SHIFTS).view(np.int64)


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, keys); set_a and set_b tell different shingle sets apart."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, one, two, keys = [], [], [], []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), length)
                counts.append(len(hashes))
                whole = xxhash.xxh3_128_digest(hashes.tobytes())
                one.append(int.from_bytes(whole[:8], "big", signed=True))
                two.append(int.from_bytes(whole[8:], "big", signed=True))
                keys.append(chunk_keys(hashes) if len(hashes) else None)
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    return rows.mapInArrow(signed, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by ``percent`` of their union or more."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_id, known = None, set()
        for batch in batches:
            good = []
            for b, text_a, text_b in zip(batch.column("b").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if b != known_id:
                    known_id, known = b, shingle_set(text_b.as_py(), length)
                other = shingle_set(text_a.as_py(), length)
                both = len(known & other)
                good.append(100 * both >= percent * (len(known) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    with_a = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
    with_both = with_a.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def still_open(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``keyed`` under keys whose documents aren't all connected yet, with their component."""
    now = keyed.join(found, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id")).drop("node")
    split = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
    return store(now.join(store(split, "open-keys"), "key"), "open")


def overlaps(sets: list[set], columns: int = 4096) -> np.ndarray:
    """How many elements any two of the sets share, counted as products of 0/1 matrices."""
    seen: dict = {}
    places = [np.fromiter((seen.setdefault(x, len(seen)) for x in s), np.int64, len(s)) for s in sets]
    often = np.bincount(np.concatenate([np.zeros(0, np.int64), *places]), minlength=len(seen)) > 1
    column = np.cumsum(often) - 1
    row = np.repeat(np.arange(len(sets)), [len(p) for p in places])
    place = np.concatenate([np.zeros(0, np.int64), *places])
    row, place = row[often[place]], column[place[often[place]]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    shared = np.zeros((len(sets), len(sets)))
    for at in range(0, int(often.sum()), columns):
        a, b = np.searchsorted(place, [at, at + columns])
        held = np.zeros((len(sets), columns), np.float32)
        held[row[a:b], place[a:b] - at] = 1
        shared += held @ held.T
    return shared


def links_between(members: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) between different components of a group: all pairs are compared, block by block.

    ``members`` has doc_id, group and component. Of the links found in a block only a set that
    connects the same documents is returned.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "place"):
            ids, component, own, low, high = (table[c].to_numpy() for c in ("doc_id", "component", "own", "low", "high"))
            found = [(ids[:0], ids[:0])]
            for a, b in zip(bounds[:-1], bounds[1:]):
                sets = [shingle_set(t.as_py(), length) for t in table["text"][a:b]]
                sizes, both = np.array([len(s) for s in sets]), overlaps(sets)
                linked = 100 * both >= percent * (sizes[:, None] + sizes[None] - both)
                linked &= component[a:b, None] != component[None, a:b]
                if low[a] != high[a]:
                    linked &= own[a:b, None] != own[None, a:b]
                reached = local_components(linked)
                some = np.flatnonzero(reached != np.arange(b - a))
                found.append((ids[a + some], ids[a + reached[some]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    met = met_in_blocks(members, "group", "doc_id", BLOCK).join(texts, "doc_id")
    met = met.select("place", "doc_id", "component", "own", "low", "high", "text").repartition("place").sortWithinPartitions("place")
    return store(met.mapInArrow(compare, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by overlapping shingle sets.

    ``docs`` has doc_id (unique) and text. Two documents link if their sets' intersection is at least
    ``percent`` per cent of the union. Null, empty and blank texts have no shingles and link with
    nothing; rows without a doc_id are left out. Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable by links) and kept (is it the document itself).
    """
    signed = store(signatures(docs, shingle_words), "signatures")
    full = signed.filter("n_shingles > 0")
    firsts = store(full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), "distinct sets")
    distinct = full.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keyed = distinct.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("met")).filter("met > 1")
    keyed = store(keyed.join(store(shared, "shared keys"), "key"), "shared")
    central = store(keyed.groupBy("doc_id").agg(F.sum("met").alias("met")), "central")
    keyed = store(keyed.drop("met").join(central, "doc_id"), "keyed")

    links, now = None, keyed.withColumn("component", F.col("doc_id"))
    for step in ("central", "any"):
        first = F.col("met") if step == "central" else F.xxhash64("doc_id", "key")
        chosen = now.groupBy("key").agg(F.max(F.struct(first, "doc_id", "n_shingles", "component")).alias("c"))
        chosen = store(chosen.select("key", F.col("c.doc_id").alias("b"), F.col("c.n_shingles").alias("n_b"), F.col("c.component").alias("component_b")), "chosen")
        alike = F.least("n_shingles", "n_b") * 100 >= F.greatest("n_shingles", "n_b") * percent
        pairs = now.join(chosen, "key").filter(alike & (F.col("component") != F.col("component_b"))).select(F.col("doc_id").alias("a"), "b").distinct()
        new = store(confirmed(pairs, docs, shingle_words, percent), "links")
        links = new if links is None else links.union(new)
        now = still_open(keyed, store(components(links), "components"))

    ties = now.groupBy("key").agg(F.min("doc_id").alias("b"))
    meeting = components(now.join(store(ties, "ties"), "key").select(F.col("doc_id").alias("a"), "b"))
    meeting = store(meeting.withColumnRenamed("component", "group"), "meeting")
    members = now.select("doc_id", "component").distinct().join(meeting, F.col("doc_id") == F.col("node"), "left")
    members = members.select("doc_id", F.coalesce("group", "doc_id").alias("group"), "component")
    links = links.union(links_between(members, docs, shingle_words, percent))

    groups = store(components(links), "components")
    copies = full.join(firsts, ["set_a", "set_b"]).select("doc_id", "first")
    copies = copies.join(groups, F.col("first") == F.col("node"), "left").select(F.col("doc_id").alias("id"), F.coalesce("component", "first").alias("component_id"))
    out = signed.select("doc_id", "n_shingles").join(copies, F.col("doc_id") == F.col("id"), "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
