"""Byte-level BPE as a streaming transducer: encode with bounded lookahead, decode as bytes arrive.

A merge list fixes how far ahead of a token the text can still change it. A
token can only be changed by a merge that joins its last part with what
follows, which needs its right-hand part to be there, which an earlier merge
further right may prevent, and so on: each step needs an earlier merge. The
longest such chain, measured in bytes, is the sufficient lookahead. The encoder
reads that far past a token and then emits it for good, so it holds a bounded
window of the text, however long a run without a word break is.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator
from itertools import chain, repeat

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelens.llm.words import WordMemo

#: How the vocabulary's authors split text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


TOKEN_BITS = 24
TOKEN_MASK = (1 << TOKEN_BITS) - 1
NO_RULE = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteDecoder:
    """Text from token ids, with a vocabulary from the JSON text of a tokenizer file."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        self.special = {a["content"]: a["id"] for a in spec["added_tokens"]}
        ordinary = ((t, i) for t, i in spec["model"]["vocab"].items() if t not in self.special)
        self.token_bytes = {i: bytes(map(letters.__getitem__, t)) for t, i in ordinary} | {i: t.encode() for t, i in self.special.items()}

    def decode(self, ids: list[int], block: int = 65_536) -> str:
        """Text of ids; bytes that end a block mid-character wait for the next one."""
        state, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for i in range(0, len(ids), block):
            out.append(state.decode(b"".join(map(self.token_bytes.__getitem__, ids[i : i + block]))))
        return "".join(out) + state.decode(b"", final=True)


class ByteBpe(ByteDecoder):
    """A byte-level BPE vocabulary with its merges: encodes as well."""

    def __init__(self, spec: dict):
        super().__init__(spec)
        letters = byte_letters()
        as_bytes = lambda token: bytes(map(letters.__getitem__, token))
        vocab = {t: i for i, t in self.token_bytes.items() if i not in self.special.values()}
        self.single = [vocab[bytes([b])] for b in range(256)]
        self.rules: dict[tuple[int, int], int] = {}  # a pair's rank, then the token it makes
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (as_bytes(x) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            self.rules[vocab[left], vocab[right]] = rank << TOKEN_BITS | vocab[left + right]
        self.lookahead = self._sufficient_lookahead()
        self.longest = max(map(len, vocab))
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.memo = WordMemo(lambda word: tuple(self.stream(word.encode())))

    def _sufficient_lookahead(self) -> int:
        """Bytes past a token's end after which no later text can change it."""
        endings = {i: (i,) for i in self.single}
        reach: dict[int, int] = {}
        for (left, right), rule in self.rules.items():  # in order of rank
            further = len(self.token_bytes[right]) + max(reach.get(x, 0) for x in endings[right])
            reach[left] = max(reach.get(left, 0), further)
            endings.setdefault(rule & TOKEN_MASK, (rule & TOKEN_MASK, *endings[right]))
        return max((reach.get(x, 0) for e in endings.values() for x in e), default=0)

    def _merge(self, data: bytes) -> list[int]:
        """Apply the merges to a bounded piece of text, lowest rank first, then leftmost."""
        parts, rule = [self.single[b] for b in data], self.rules.get
        pairs = list(map(rule, zip(parts, parts[1:]), repeat(NO_RULE)))
        while pairs:
            best = min(pairs)
            if best == NO_RULE:
                break
            i = pairs.index(best)
            joined = parts[i] = best & TOKEN_MASK
            del parts[i + 1], pairs[i]
            if i:
                pairs[i - 1] = rule((parts[i - 1], joined), NO_RULE)
            if i < len(pairs):
                pairs[i] = rule((joined, parts[i + 1]), NO_RULE)
        return parts

    def stream(self, word: bytes) -> Iterator[int]:
        """Tokens of one word, each emitted once the lookahead past its end is read."""
        at, window = 0, self.lookahead + 2 * self.longest
        while len(word) - at > window:
            end = at
            for token in self._merge(word[at : at + window]):
                if end + len(self.token_bytes[token]) > at + window - self.lookahead:
                    break
                end += len(self.token_bytes[token])
                yield token
            at = end
        yield from self._merge(word[at:])

    def encode(self, text: str) -> list[int]:
        memo, find = self.memo, WORD.findall
        if not self.special or not any(s in text for s in self.special):
            return list(chain.from_iterable(map(memo.__getitem__, find(text))))
        out: list[int] = []
        for part in self._split_special.split(text):
            out += [self.special[part]] if part in self.special else chain.from_iterable(map(memo.__getitem__, find(part)))
        return out


def encode_text(text: Column, tokenizer_json: str) -> Column:
    """Token ids (array of int) of a text column; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(json.loads(tokenizer_json))
        for column in columns:
            yield pa.array((bpe.encode(t.as_py() or "") for t in column), pa.list_(pa.int32()), size=len(column))

    return encoded(text)


def decode_ids(ids: Column, tokenizer_json: str) -> Column:
    """The text of a column of token ids, special tokens included; null ids count as empty."""

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteDecoder(json.loads(tokenizer_json))
        for column in columns:
            yield pa.array((bpe.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in column), pa.string(), size=len(column))

    return decoded(ids)
