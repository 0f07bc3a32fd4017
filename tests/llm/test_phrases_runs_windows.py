"""Collocations, periodic runs and window packing against brute force and the public tokenizer library.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelens.llm import collocations, window_packing
from quotelens.llm.periodic_runs import collapsed, periodic_runs, runs_in_words

CLASHING = "doc_id long, text string, lang string, times string, phrase string, row string, group string, start string"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, text, lang, "x", "x", "x", "x", "x") for i, text, lang in rows], CLASHING)


# Periodic runs


def runs_by_definition(words, exponent, shortest):
    found = []
    for q in range(1, len(words) // exponent + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, q))
            if length >= max(shortest, exponent * q) and not smaller:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("exponent, shortest", [(4, 6), (2, 2), (3, 5), (2, 8)])
def test_runs_equal_their_definition(exponent, shortest):
    pick = random.Random(exponent * 100 + shortest)
    for _ in range(800):
        words = [b"w%d" % pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(pick.randrange(60))]
        if words and pick.random() < 0.5:
            at = pick.randrange(len(words))
            period = 1 + pick.randrange(max(1, (len(words) - at) // 3 + 1))
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        assert runs_in_words(words, exponent, shortest) == runs_by_definition(words, exponent, shortest)


def test_runs_collapse_to_their_first_period(spark):
    texts = ["no no no no no no", "so it went on it went on it went on it went on again", None, "", " \n ", "a\tb\nc", "x " * 5, "é é " * 9]
    rows = docs_of(spark, [(i, t, None) for i, t in enumerate(texts)]).select(periodic_runs(F.col("text")).alias("f")).select("f.*").collect()
    assert [r.collapsed for r in rows] == ["no", "so it went on again", "", "", "", "a b c", "x x x x x", "é é"]
    assert [[tuple(run) for run in r.runs] for r in rows] == [[(0, 6, 1)], [(1, 12, 3)], [], [], [], [], [], [(0, 9, 1)]]


def test_a_long_text_of_two_words_has_its_runs():
    words = [b"ab"[i : i + 1] for i in np.random.default_rng(5).integers(0, 2, 60_000)]
    runs = runs_in_words(words)
    for start, length, period in runs:
        assert words[start : start + length - period] == words[start + period : start + length]
        assert not start or words[start - 1] != words[start - 1 + period]
    assert len(runs) > 1000 and len(collapsed(words, runs)) < 120_000


# Collocations


def phrases_by_definition(rows, best, least):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, times in counts.items():
        ranked = []
        for phrase, a in times.items():
            longer = [b for p, b in times.items() if len(p) == 3 and b >= least and len(phrase) == 2 and phrase in (p[:2], p[1:])]
            if len(phrase) > 1 and a >= least and not any(2 * b >= a for b in longer):
                cuts = [(10**6 * a * a // (times[phrase[:k]] * times[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), times[phrase[:k]], times[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_collocations_equal_their_definition(spark, monkeypatch):
    pick = random.Random(4)
    vocabulary = ["New", "york", "City", "of", "the", "the", "É", "é", "x y", "\x00", "don't"]
    rows = []
    for i in range(300):
        words = "".join(pick.choice(vocabulary) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(40))
        rows.append((i, words, pick.choice(["en", "en", "de", None])))
    rows += [(7, "New York City " * 50, "en")] * 3 + [(None, None, "fr"), (8, "", "en"), (9, "only once", "it")]
    for chunk in (2_000_000, 500):
        monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
        got = collocations.best_phrases(docs_of(spark, rows), 60, least=5).collect()
        assert sorted(map(tuple, got)) == phrases_by_definition(rows, 60, 5)
    assert collocations.best_phrases(docs_of(spark, []), 10).count() == 0


def test_a_text_read_in_blocks_keeps_its_phrases():
    whole, blocks = collocations.WordStream(), collocations.WordStream()
    text = b"one two, Three four\tfive\nsix " * 40
    assert whole.add(text) == blocks.add(text, block=7)
    assert whole.words()[0].tolist() == blocks.words()[0].tolist()


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 123_456_789_012, 123_456_789_013, 987_654_321_098
    row = spark.range(1).select(F.expr(collocations.exact_score(f"{a}L", f"{left}L", f"{right}L")).alias("score")).first()
    assert row.score == 10**6 * a * a // (left * right)


# Window packing


def tokenizer_json():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json")) as file:
        return file.read()


def test_windows_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    spec = tokenizer_json()
    library = Tokenizer.from_str(spec)
    pick = random.Random(3)
    texts = [None, "", "<|endoftext|> inside<|endoftext|>", "日本語 \U0001f600", "one " * 5000, " " * 1_200_000 + "x"]
    texts += [" ".join(pick.choice(["lorem", "Ipsum's", "12", "sit!"]) for _ in range(pick.randrange(900))) for _ in range(120)]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    placed = window_packing.pack_windows(docs_of(spark, [*rows, (None, "no id", "en"), (None, "no id", "en")]), spec).collect()
    of_document, in_window = defaultdict(list), defaultdict(list)
    for piece in placed:
        of_document[piece.doc_id].append(piece)
        in_window[piece.sequence_id].append(piece)
    assert len(of_document[None]) == 2
    for i, text, _ in rows:
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for piece in sorted(of_document[i], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    padding = 0
    for pieces in in_window.values():
        fill = 0
        for piece in sorted(pieces, key=lambda p: p.offset):
            assert piece.offset == fill
            fill += piece.length
        assert fill <= 1024
        padding += 1024 - fill if fill & (fill - 1) else 0
    assert padding < 0.02 * sum(p.length for p in placed)
    assert window_packing.pack_windows(docs_of(spark, []), spec).count() == 0


def test_the_tightest_open_window_is_taken():
    pick, opened, rooms = random.Random(8), window_packing.OpenWindows(64), {}
    for number in range(2000):
        length = pick.randrange(1, 65)
        found = opened.take_tightest(length)
        fitting = [room for room in rooms.values() if room >= length]
        assert (found[1] if found else None) == (min(fitting) if fitting else None)
        if found:
            assert rooms.pop(found[0]) == found[1]
        room = pick.randrange(1, 65)
        opened.put(number, room)
        rooms[number] = room
