"""Packing token windows by best fit decreasing, with next to no padding.

Documents longer than a window are first cut into full windows. What is left of
each, longest first, goes to the tightest open window that holds it; a segment
tree over the windows' remaining room finds that one. A small share of the
documents, the fillers, give their rest in pieces of 512, 256, 128, ... tokens
instead. These go last and close the gaps that whole pieces leave. Windows may
also be as long as any power of two, so fillers left over need no padding either.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.llm.bpe import WORD, ByteDecoder
from quotelens.llm.tables import store

PIECES_PER_GROUP = 65_536
#: One document in so many is a filler.
FILLERS = 32

PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>"


class ByteEncoder:
    """Token ids, as an array, under a byte-level BPE vocabulary given as a tokenizer file's JSON text."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        vocabulary = ByteDecoder(json.loads(tokenizer_json))
        special = vocabulary.special
        ranks = {token: i for i, token in vocabulary.token_bytes.items() if i not in special.values()}
        self.json = tokenizer_json
        self.fast = tiktoken.Encoding("bytes", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern gives up on a million spaces in a row
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_str(self.json).encode(text, add_special_tokens=False).ids, np.uint32)


def cut_lengths(tokens: int, window: int, filler: bool) -> list[int]:
    """Full windows, then the rest: whole, or as its powers of two for a filler."""
    rest = tokens % window
    powers = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return [window] * (tokens // window) + (powers if filler else [rest] if rest else [])


def window_pieces(text: Column, filler: Column, tokenizer_json: str, end_id: int = 0, window: int = 1024) -> Column:
    """The pieces of each document's token ids, ``end_id`` included: start, length, a checksum of
    the ids as little-endian unsigned 32-bit numbers, and the document's length. A null text is empty."""

    @F.arrow_udf(PIECES)
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder, names = ByteEncoder(tokenizer_json), ("start", "length", "ids_crc32", "doc_tokens")
        for texts, fillers in columns:
            offsets, rows = [0], []
            for text, is_filler in zip(texts, fillers):
                ids = np.append(encoder.encode(text.as_py() or ""), end_id).astype("<u4")
                start = 0
                for length in cut_lengths(len(ids), window, is_filler.as_py()):
                    rows.append((start, length, zlib.crc32(ids[start : start + length]), len(ids)))
                    start += length
                offsets.append(len(rows))
            fields = [pa.array(values, pa.int64()) for values in zip(*rows)] or [pa.array([], pa.int64())] * len(names)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, names))

    return cut(text, filler)


class OpenWindows:
    """Open windows by remaining room, in a segment tree that counts them."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, number: int, room: int) -> None:
        self.by_room[room].append(number)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window (number, room) with the least room for ``length``, if any has."""
        counts, node = self.counts, self.leaves + length
        while not counts[node]:
            while node & 1:  # nothing further right under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: list[int], order: list[int], window: int) -> tuple[list[int], list[int], list[int]]:
    """Place pieces in the given order; each one's window and place in it, and the windows' fills."""
    opened, fills = OpenWindows(window), []
    number, offset = [0] * len(lengths), [0] * len(lengths)
    for piece in order:
        length = lengths[piece]
        chosen, room = opened.take_tightest(length) or (len(fills), window)
        if chosen == len(fills):
            fills.append(0)
        number[piece], offset[piece] = chosen, window - room
        fills[chosen] += length
        if room > length:
            opened.put(chosen, room - length)
    return number, offset, fills


def place_pieces(lengths: np.ndarray, fillers: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's window, numbered from 0, and its place there."""
    order = np.lexsort((-lengths, fillers & (lengths < window)))
    number, offset, fills = map(np.array, best_fit_decreasing(lengths.tolist(), order.tolist(), window))
    # a window of fillers alone that would need padding falls apart into windows without any
    others = np.bincount(number, (lengths & (lengths - 1)) != 0, minlength=len(fills))
    apart = ((others == 0) & ((fills & (fills - 1)) != 0))[number]
    number[apart] = len(fills) + np.arange(apart.sum())
    offset[apart] = 0
    return number, offset


def pack_windows(docs: DataFrame, tokenizer_json: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into windows: one row per piece with its place.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset. ``window`` is a power
    of two. Null and empty texts give one piece that holds only ``end_id``. Repeated rows are packed
    as often as they come, whatever their ids, and an empty table gives none. Pieces are dealt into
    groups of a bounded number, so no task's memory grows with the table.
    """
    filler = F.xxhash64("text", F.lit("filler")) % FILLERS == 0
    cut = docs.select("doc_id", F.coalesce(filler, F.lit(False)).alias("filler"), "text")
    cut = cut.select("doc_id", "filler", F.explode(window_pieces(F.col("text"), F.col("filler"), tokenizer_json, end_id, window)).alias("p"))
    pieces = store(cut.select(F.col("doc_id").cast("long"), "filler", "p.*", F.monotonically_increasing_id().alias("row")), "window-pieces")
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))

    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("row", "ascending"), ("start", "ascending")])
        number, offset = place_pieces(rows["length"].to_numpy(), rows["filler"].to_numpy(), window)
        number += rows["group"][0].as_py() << 32
        return rows.select(kept).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(place, ", ".join(f"{n} long" for n in [*kept, "sequence_id", "offset"]))
