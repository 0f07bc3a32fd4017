"""Token counts of texts under a unigram vocabulary, sharing work between words.

The best split of a word into pieces comes from a forward pass: the score of a
prefix is the best over its last piece. All words with one prefix share that
prefix's scores. The distinct words of a batch, in sorted order, are a trie
walked depth first: the walk keeps the forward scores of the current path,
goes back to where the next word branches off, and scores only what is new.
A word's end holds its token count, which every later occurrence reuses.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"


class UnigramCounter:
    """Counts tokens of texts: ``pieces`` maps each piece to its log-probability.

    A character that no piece covers counts as one token per UTF-8 byte. Of
    equally good splits the one whose last piece is longest is taken.
    """

    def __init__(self, pieces: dict[str, float], remembered: int = 500_000):
        self.pieces, self.remembered = pieces, remembered
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Store the token count of every word, scoring each shared prefix once."""
        pieces, longest, unknown = self.pieces, self.longest, self.unknown
        before, scores, counts = WORD_START, [0.0, *self._first()[0]], [0, *self._first()[1]]
        for word in sorted(words):
            path = WORD_START + word
            shared, most = 1, min(len(path), len(before))
            while shared < most and path[shared] == before[shared]:
                shared += 1
            del scores[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(path) + 1):
                best = scores[end - 1] + unknown
                count = counts[end - 1] + len(path[end - 1].encode("utf-8", "replace"))
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    score = pieces.get(path[start:end])
                    if score is not None and scores[start] + score >= best:
                        best, count = scores[start] + score, counts[start] + 1
                scores.append(best)
                counts.append(count)
            before = path
            self.counts[word] = counts[-1]

    def _first(self) -> tuple[list[float], list[int]]:
        known = WORD_START in self.pieces
        return [self.pieces[WORD_START] if known else self.unknown], [1 if known else len(WORD_START.encode())]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; words are runs without white space."""
        words = [t.split() if t else [] for t in texts]
        new = set().union(*words).difference(self.counts)
        if len(self.counts) + len(new) > self.remembered:
            self.counts.clear()
            new = set().union(*words)
        self.learn(new)
        return [sum(map(self.counts.__getitem__, w)) for w in words]


def ranked_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with log-probabilities by Zipf's law of their rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    weights = [1 / (rank + 2.7) for rank in range(len(usual))]
    total = math.log(sum(weights))
    return {model.id_to_piece(i): math.log(w) - total for i, w in zip(usual, weights)}


def token_count(text: Column, pieces: dict[str, float], texts_at_once: int = 500) -> Column:
    """Tokens (long) of a text column; 0 for a null, empty or blank text."""

    @F.arrow_udf("bigint")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = UnigramCounter(pieces)
        for column in columns:
            counts: list[int] = []
            for i in range(0, len(column), texts_at_once):
                counts += counter.count(column.slice(i, texts_at_once).to_pylist())
            yield pa.array(counts, pa.int64())

    return counted(text)
