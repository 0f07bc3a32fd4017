"""Remembering a function of words while texts stream by."""

from __future__ import annotations


class WordMemo(dict):
    """``memo[word]`` is ``make(word)``, remembered for the words used lately.

    When ``size`` words are held, the next ones start a new generation; a word of the last one
    moves over when it is used again, and what is left of it then goes. Words longer than
    ``longest`` are never kept, so memory stays bounded however many distinct words there are.
    """

    def __init__(self, make, size: int = 120_000, longest: int = 48):
        super().__init__()
        self.make, self.size, self.longest = make, size, longest
        self.before: dict = {}

    def __missing__(self, word):
        value = self.before.get(word)
        if value is None:
            value = self.make(word)
            if len(word) > self.longest:
                return value
        if len(self) >= self.size:
            self.before = dict(self)
            self.clear()
        self[word] = value
        return value
