"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. Pieces
are dealt into groups of a bounded number. Within a group each piece, longest
first, goes to the fullest sequence that still holds it. A local search then
moves tokens from the emptiest sequence into fuller ones: a document moves if
it fits, or one or two documents change places with a shorter one. Every step
raises the sum of squared fills, so fills spread apart until sequences empty.
What stays well under-filled in any group is dealt anew and packed together.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import store
from quotelens.llm.words import WordMemo

PIECES_PER_GROUP = 8192
#: Sequences filled less than this are packed again with those of other groups.
WELL_FILLED = 0.97

#: Marks that often follow a word and are split from it.
MARKS = ".,;:!?*&#$%)"

PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def remembered_ids(tokenizer, size: int = 400_000) -> WordMemo:
    """The ids of parts of a text without white space, as little-endian unsigned 32-bit numbers.

    Most parts are one word of Latin letters, maybe with marks after it. Its letters are spelled as
    the tokenizer spells each one and go straight to the merge list, which is several times faster.
    """

    def spelled(letter: str) -> str:
        normal = tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
        return "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    spelling = {n: spelled(chr(n)) for n in range(256) if chr(n).isalpha()}
    merges = tokenizer.model

    def encode(part: str) -> bytes:
        word = part.rstrip(MARKS)
        if not word.isalpha() or max(word) > "\xff":
            ids = tokenizer.encode(part, add_special_tokens=False).ids
        elif len(word) < len(part):
            return memo[word] + memo[part[len(word) :]]
        else:
            ids = [token.id for token in merges.tokenize(word.translate(spelling))]
        return struct.pack(f"<{len(ids)}I", *ids)

    memo = WordMemo(encode, size)
    return memo


def token_pieces(text: Column, tokenizer_json: str, end_id: int = 0, capacity: int = 2048) -> Column:
    """The pieces of each document: its token ids, then ``end_id``, cut after ``capacity`` ids.

    Each has its number, the ids before it, its length, and a checksum of its ids as
    little-endian unsigned 32-bit numbers. A null text counts as empty. The tokenizer must
    treat white-space separated parts of a text alone, and so the letters and the marks in them, as
    word-end vocabularies do.
    """

    @F.arrow_udf(PIECE)
    def cut(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        ids_of = remembered_ids(tokenizer)
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        fields = [pa.field("piece", pa.int32()), *(pa.field(n, pa.int64()) for n in ("start", "length", "ids_crc32"))]
        for column in columns:
            offsets, pieces, starts, lengths, sums = [0], [], [], [], []
            for text in column:
                parts = (text.as_py() or "").replace("\n", " ").split(" ")
                ids = b"".join(map(ids_of.__getitem__, parts)) + end
                for n, at in enumerate(range(0, len(ids), step)):
                    piece = ids[at : at + step]
                    pieces.append(n)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                offsets.append(len(pieces))
            values = pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip((pieces, starts, lengths, sums), fields)], fields=fields)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return cut(text)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each item, longest first, into the fullest bin that holds it; bins are lists of items."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fitting = rooms >> lengths[item]
        if fitting:
            room = lengths[item] + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        with_room[room - lengths[item]].append(chosen)
        rooms |= 1 << (room - lengths[item])
    return bins


def swap_search(lengths: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Empty the emptiest bins into fuller ones by moves and exchanges, as long as a bin can be saved.

    The steps taken raise the sum of squared fills, which is bounded, so the search ends.
    """
    size = np.asarray(lengths, np.int64)
    fill = np.array([size[b].sum() for b in bins], np.int64)
    where = np.empty(len(size), np.int64)
    for b, items in enumerate(bins):
        where[items] = b
    fewest = -(-int(size.sum()) // capacity)
    closed = np.zeros(len(bins), bool)
    while np.count_nonzero(fill) > fewest:
        open_bins = np.flatnonzero((fill > 0) & ~closed)
        if len(open_bins) < 2:
            break
        source = open_bins[np.argmin(fill[open_bins])]
        if not _shift(size, fill, where, source, capacity):
            closed[source] = True
    return [np.flatnonzero(where == b).tolist() for b in np.flatnonzero(fill)]


def _shift(size, fill, where, source, capacity) -> bool:
    """One step that moves as many tokens as possible from ``source`` to a bin at least as full."""
    own = np.flatnonzero(where == source)
    room = capacity - fill
    target = (fill >= fill[source]) & (room > 0)
    target[source] = False
    if not target.any():
        return False
    widest = int(room[target].max())
    movable = own[size[own] <= widest]
    if len(movable):
        item = movable[np.argmax(size[movable])]
        fits = np.flatnonzero(target & (room >= size[item]))
        to = fits[np.argmin(room[fits])]
        where[item] = to
        fill[to] += size[item]
        fill[source] -= size[item]
        return True
    others = np.flatnonzero(target[where])
    own = own[np.argsort(size[own], kind="stable")]
    own = own[np.r_[True, True, size[own][2:] != size[own][:-2]][: len(own)]]  # two of a length stand for all
    gives = [(int(size[a]), (a,)) for a in own]
    gives += [(int(size[a] + size[b]), (a, b)) for a, b in combinations(own, 2)]
    best, chosen = 0, None
    for length, items in gives:
        gain = length - size[others]
        gain[(gain <= 0) | (gain > room[where[others]])] = 0
        at = int(np.argmax(gain)) if len(gain) else 0
        if len(gain) and gain[at] > best:
            best, chosen = int(gain[at]), (items, others[at])
    if not chosen:
        return False
    items, other = chosen
    to = where[other]
    where[list(items)], where[other] = to, source
    fill[to] += best
    fill[source] -= best
    return True


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    return swap_search(lengths, best_fit(lengths, capacity), capacity)


def pack_pieces(pieces: DataFrame, key: list[str], capacity: int = 2048) -> DataFrame:
    """Give every piece (``length`` at most ``capacity``) its ``sequence_id`` and ``offset``.

    ``key`` names the columns that tell pieces apart; equal rows are all packed. Offsets
    leave no gap. The number of rounds grows with the logarithm of the number of groups.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "fill")]
    schema = pieces.select(*columns).schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint,fill:bigint"
    todo, done, first_id = store(pieces.select(*columns), "pieces"), [], 0
    rows = todo.count()
    while True:
        groups = max(1, -(-rows // PIECES_PER_GROUP))
        packed = store(_pack_groups(todo, columns, key, groups, first_id, capacity, schema), "packed")
        first_id += groups << 20
        under = F.col("fill") < int(WELL_FILLED * capacity)
        left = packed.filter(under).count() if groups > 1 else 0
        if left in (0, rows):
            done.append(packed)
            break
        done.append(packed.filter(~under))
        todo, rows = packed.filter(under).select(*columns), left
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("fill")


def _pack_groups(pieces, columns, key, groups, salt, capacity, schema) -> DataFrame:
    def pack_group(_, rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["__group"].iloc[0])
        rows = rows.sort_values(["length", *key], ascending=False, kind="stable")[columns].reset_index(drop=True)
        lengths = rows["length"].tolist()
        sequence, offset, fill = (np.zeros(len(rows), np.int64) for _ in range(3))
        for n, items in enumerate(pack(lengths, capacity)):
            sizes = np.asarray(lengths, np.int64)[items]
            sequence[items] = salt + (group << 20) + n
            offset[items] = np.cumsum(sizes) - sizes
            fill[items] = sizes.sum()
        return rows.assign(sequence_id=sequence, offset=offset, fill=fill)

    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(*key, F.lit(salt)), F.lit(groups)).cast("int"))
    return dealt.groupBy("__group").applyInPandas(pack_group, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text): one row per piece with its place.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Null and empty
    texts give one piece that holds only ``end_id``. Repeated rows are packed as often as they
    come, and an empty table gives none.
    """
    pieces = docs.select("doc_id", F.explode(token_pieces(F.col("text"), tokenizer_json, end_id, capacity)).alias("p"))
    return pack_pieces(pieces.select("doc_id", "p.*"), ["doc_id", "piece"], capacity)
