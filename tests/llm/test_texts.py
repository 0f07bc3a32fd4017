"""Text jobs against brute force, exact round trips and the public tokenizer libraries."""

import json
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelens.llm import bpe, line_dedup, packing, pseudonyms, quality, text_duplicates, token_counts

DOCS = "doc_id long, text string, n_tokens string"
TEXTS = ["", None, " ", "plain words", "It's 12345½ — naïve\n\n  \tend ", "<|endoftext|> said<|endoftext|>", "=-" * 900, "a" * 3000, "plain words", "日本語 \U0001f600 é́"]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_bpe_equals_the_library_and_decodes_exactly(spark):
    from tokenizers import Tokenizer

    text = open(vocabulary("byte_bpe_50k.json")).read()
    library = Tokenizer.from_str(text)
    docs = docs_of(spark, TEXTS).select("doc_id", "text", bpe.encode_text(F.col("text"), text).alias("ids"))
    for row in docs.withColumn("again", bpe.decode_ids(F.col("ids"), text)).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.again == (row.text or "")


def test_stable_tokens_need_no_more_than_the_lookahead(spark):
    coder = bpe.ByteBpe(json.loads(open(vocabulary("byte_bpe_50k.json")).read()))
    pick = random.Random(2)
    tokens = list(coder.token_bytes.values())
    for _ in range(5):
        word = b"".join(pick.choice(tokens[:400]) for _ in range(3000))
        assert list(coder.stream(word)) == coder._merge(word)


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer, models

    pieces = token_counts.ranked_pieces(vocabulary("piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], unk_id=0, byte_fallback=False))
    words = ["the", "there", "therefore", "thermal", "inter", "international", "x", "plain"]
    counts = docs_of(spark, [*words, None, "", "the thermal  there"]).select(token_counts.token_count(F.col("text"), pieces)).collect()
    each = [len(library.encode("▁" + w).ids) for w in words]
    assert [c[0] for c in counts] == [*each, 0, 0, each[0] + each[3] + each[1]]


def test_remembered_ids_equal_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    ids_of = packing.remembered_ids(library, size=8)
    odd = ["", ".", "..", "Wörd", "ÀÉ!?", "ß).", "ª.", "µX", "Ÿa", "İ.", "don't.", "a:)", "a#$%", "x1,", "e\u0301a.", "a<|endoftext|>.", "<|endoftext|>"]
    for part in [*odd, *odd, *"Naïve words come again, again; and AGAIN!".split()]:
        expected = library.encode(part, add_special_tokens=False).ids
        assert ids_of[part] == b"".join(i.to_bytes(4, "little") for i in expected)


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    text = open(vocabulary("word_bpe_49k.json")).read()
    library = Tokenizer.from_str(text)
    texts = [*TEXTS, *["word " * n for n in range(1, 60)]]
    rows = packing.pack_documents(docs_of(spark, texts), text, capacity=64).collect()
    places, tokens = {}, 0
    for doc, content in enumerate(texts):
        ids = [*library.encode(content or "", add_special_tokens=False).ids, 0]
        tokens += len(ids)
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(ids), 64))
        for r in pieces:
            data = b"".join(i.to_bytes(4, "little") for i in ids[r.start : r.start + r.length])
            assert r.ids_crc32 == zlib.crc32(data)
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= -(-tokens // 64) + 1


def test_local_search_saves_bins():
    pick = random.Random(0)
    lengths = [pick.randint(500, 800) for _ in range(1500)]
    first = packing.best_fit(lengths, 2048)
    found = packing.swap_search(lengths, first, 2048)
    assert sorted(i for b in found for i in b) == list(range(1500))
    assert all(sum(lengths[i] for i in b) <= 2048 for b in found)
    assert len(found) < len(first)


def test_pseudonyms_are_valid_linked_and_reversible_in_number():
    # Personal data made up for this test.
    names = pseudonyms.Pseudonyms("one key")
    assert sorted(names.permute(i, 1000, "x") for i in range(1000)) == list(range(1000))
    text = "pay 4111 1111 1111 1111 or 4111111111111111 by 31.12.1999, 1999-12-31; mail a.b7@mail.example.com, call +1 (212) 555-0123"
    new = names.replace(text)
    for old in ("4111", "31.12.1999", "1999-12-31", "a.b7", "555-0123"):
        assert old not in new
    spaced, plain = re.search(r"pay ([\d ]+) or (\d+)", new).groups()
    assert spaced.replace(" ", "") == plain and pseudonyms.luhn_digit(plain[:-1]) == plain[-1]
    day, iso = re.search(r"by ([\d.]+), ([\d-]+)", new).groups()
    assert iso.split("-") == day.split(".")[::-1]
    assert names.replace("CC BY-NC 4.0, page 12 of 1234567890123456") == "CC BY-NC 4.0, page 12 of 1234567890123456"


@pytest.mark.parametrize(
    "value, text",
    [
        ("4111 1111 1111 1111", "{} 123"),
        ("4111 1111 1111 1111", "{} 12/27"),
        ("4111 1111 1111 1111", "no. 12345 {} 7"),
        ("4111111111111111", "12 {} 123"),
        ("3782 822463 10005", "{} 1234"),
        ("ES91 2100 0418 4502 0005 1332", "{} BIC"),
        ("ES91 2100 0418 4502 0005 1332", "NR12 {} 4111 1111 1111 1111"),
        ("john.smith@mail.example.com", "token: {}"),
    ],
)
def test_values_are_found_beside_others(value, text):
    # Numbers and addresses made up for this test.
    names = pseudonyms.Pseudonyms("one key")
    alone = names.replace(value)
    assert alone != value
    assert names.replace(text.format(value)).startswith(text.split("{}")[0] + alone)
    assert "4111 1111" not in names.replace(text.format(value))


def test_telephone_numbers_in_all_styles():
    # Numbers made up for this test.
    names = pseudonyms.Pseudonyms("one key")
    styles = ["+12125550123", "+1 212 555 0123", "212 555 0123", "212-555-0123", "(212) 555-0123", "+1 (212) 555-0123", "+1.212.555.0123", "212 555-0123"]
    found = [names.replace(f"call {s} 4567 now") for s in styles]
    assert len({re.sub(r"\D", "", f)[-14:] for f in found}) == 1
    for style, new in zip(styles, found):
        assert style not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {style} 4567 now")


def test_rows_of_numbers_stay():
    rows = " ".join(str(n) for n in range(1990, 2030)) + "\n" + " ".join(str(n) for n in range(10, 100))
    assert pseudonyms.Pseudonyms("one key").replace(rows) == rows


def test_pseudonymised_column_keeps_nulls(spark):
    out = docs_of(spark, [None, "", "nothing here"]).select(pseudonyms.pseudonymised(F.col("text"), "k").alias("t")).collect()
    assert [r.t for r in out] == [None, "", "nothing here"]


def test_quality_votes_on_held_out_texts(spark):
    pick = random.Random(4)
    say = lambda: " ".join("".join(pick.choice("aeiourstn") for _ in range(pick.randint(2, 8))) for _ in range(60))
    texts = [say() if i % 3 else pick.choice([say().upper() + "!!", say().replace(" ", "### "), "word " * 80]) for i in range(300)]
    docs = docs_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(201, None)], "doc_id long, quality int")
    scores = [r.s for r in docs.select("doc_id", quality.quality_score(F.col("text"), quality.fit_on_sample(docs, labels)).alias("s")).orderBy("doc_id").collect()]
    right = [(scores[i] >= 0.7) == (i % 3 > 0) for i in range(200, 300)]
    assert sum(right) >= 95 and all(0 <= s <= 1 for s in scores)
    none = quality.fit_on_sample(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), none)).collect()} == {0.5}


PROSE = {
    "Cyrillic": "сегодня утром мы пошли на рынок чтобы купить свежий хлеб и молоко потом вернулись домой где нас ждали дети они хотели играть во дворе",
    "Greek": "σήμερα το πρωί πήγαμε στην αγορά για να πάρουμε φρέσκο ψωμί και γάλα μετά γυρίσαμε στο σπίτι όπου μας περίμεναν τα παιδιά",
    "Arabic": "ذهبنا هذا الصباح إلى السوق لشراء الخبز الطازج والحليب ثم عدنا إلى البيت حيث كان الأطفال ينتظرون اللعب في الحديقة",
    "Chinese": "今天 早上 我们 去 市场 买 新鲜 面包 和 牛奶 然后 回家 孩子 都在 等着 我们 他们 想在 院子 里面 玩耍",
}


@pytest.mark.parametrize("script", PROSE)
def test_quality_tells_prose_from_random_letters_in_each_script(script):
    # Texts made up for this test: the bad ones have the good ones' letters and spacing in random order.
    pick, texts, labels = random.Random(6), [], []
    for i in range(1200):
        name = list(PROSE)[i // 2 % 4]
        words = pick.choices(PROSE[name].split(), k=60)
        if i % 2:
            letters = pick.sample("".join(words), len("".join(words)))
            words = ["".join(letters.pop() for _ in word) for word in words]
        texts.append((name, ("" if name == "Chinese" else " ").join(words)))
        labels.append(1 - i % 2)
    shares, labels = np.stack([quality.term_shares(t) for _, t in texts]).astype(np.float32), np.array(labels)
    model = quality.NeighbourVote.fit(shares[:800], labels[:800])
    held_out = [i for i in range(800, 1200) if texts[i][0] == script]
    right = (model.scores(shares[held_out]) >= 0.7) == labels[held_out]
    assert right.mean() >= 0.95, right.mean()


def edited(pick, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = pick.randrange(len(letters))
        letters[at : at + pick.randint(0, 1)] = pick.choice(["", "x", "é"])
    return "".join(letters)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_against_brute_force(spark, edits):
    pick = random.Random(edits)
    base = ["".join(pick.choice("abcd efgh") for _ in range(pick.randint(15, 50))) for _ in range(25)]
    texts = ["\n".join(edited(pick, pick.choice(base), pick.choice([0, 0, 1, 2, 4])) for _ in range(pick.randint(0, 4))) for _ in range(60)]
    texts += [None, "", "\n\n", "same line of twenty letters\nsame line of twenty letters"]
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs_of(spark, texts), edits).collect()}
    seen = []
    for doc, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            if len(line) < 20 or all(edit_distance(line, s) > edits for s in seen):
                kept.append(line)
            if len(line) >= 20:
                seen.append(line)
        assert got[doc].text == "\n".join(kept)
    assert line_dedup.without_repeated_lines(docs_of(spark, texts).limit(0)).count() == 0


def test_edits_of_lines_count_characters(spark):
    lines = ["今天天气很好我们一起去公园散步然后回家吃晚饭", "Сегодня хорошая погода и мы идём гулять", "A naive reader of the café menu"]
    near = ["今天天气很好我们大家一起去公园散步然后回家吃晚饭", "Сегодня хорошая погодаяя и мы идём гулять", "A naïve reader of the cafe menu"]
    far = ["今天天气很好我们和大家一起去公园散步然后回家吃晚饭", "Сегодня хорошая погодаяяя и мы идём гулять", "A naïve reader of thé cafe menu"]
    rows = line_dedup.without_repeated_lines(docs_of(spark, [*lines, *near])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [*lines, "", "", ""]
    rows = line_dedup.without_repeated_lines(docs_of(spark, [*lines, *far])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [*lines, *far]


def test_lines_with_other_numbers_stay(spark):
    # Invoices, log lines and table rows made up for this test.
    kept = [f"Invoice {n} was paid in full" for n in range(1001, 1030)]
    kept += [f"2024-05-{d:02d} 10:00 service started again" for d in range(1, 29)]
    kept += [f"| northern region | {a} | {b} |" for a in range(3) for b in range(3)] + ["costs of 1.5 million in total", "costs of 15 million in total"]
    near = ["Invoice 1001 was paid in full.", "invoice 1007 was paid in full", "|northern region | 1 | 2 |"]
    rows = line_dedup.without_repeated_lines(docs_of(spark, ["\n".join(kept), "\n".join(near)])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["\n".join(kept), ""]


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_against_brute_force(spark, length):
    pick = random.Random(length)
    words = ["w%d" % i for i in range(400)]
    base = [[pick.choice(words) for _ in range(pick.randint(1, 90))] for _ in range(25)]
    texts = []
    for _ in range(110):
        text = list(pick.choice(base))
        for _ in range(pick.choice([0, 0, 1, 2, 5])):
            text[pick.randrange(len(text))] = pick.choice(words)
        texts.append(" ".join(text).upper() if pick.random() < 0.3 else "  ".join(text))
    texts += [None, "", " \n"]
    sets = [text_duplicates.shingle_set(t, length) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = text_duplicates.near_duplicates(docs_of(spark, texts), length).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_values_in_many_styles_get_pseudonyms_of_their_format():
    # All values are invented for this test.
    names = pseudonyms.Pseudonyms("key")
    styles = {
        "at 1999-12-31T10:00:00Z": r"at \d{4}-\d\d-\d\dT10:00:00Z",
        "born 31 December 1999": r"born \d{1,2} [A-Z][a-z]+ \d{4}",
        "le 3 août 2001": r"le \d{1,2} [a-zéû]+ \d{4}",
        "MARCH 05, 2020.": r"[A-Z]+ \d\d, \d{4}\.",
        "due 12/31/99": r"due \d\d/\d\d/\d\d",
        "on 1/2/2020": r"on [1-9]\d?/[1-9]\d?/\d{4}",
        "id 123 45 6789": r"id \d{3} \d\d \d{4}",
        "password=P@ssw0rd!x9": r"password=[A-Z]@[a-z]{3}\d[a-z]{2}![a-z]\d",
        "password: hunterlongword": r"password: [a-z]{14}",
        "name@münchen.de": r"[a-z]{4}@[a-z][^\W\d_a-zA-Z][a-z]{5}\.de",
        "jörg.müller@example.de": r"[a-z][^\W\d_a-zA-Z][a-z]{2}\.[a-z][^\W\d_a-zA-Z][a-z]{4}@[a-z]{7}\.de",
        "from 2001:db8::8a2e:370:7334": r"from [0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}",
        "de89 3704 0044 0532 0130 00": r"de\d\d \d{4} \d{4} \d{4} \d{4} \d\d",
        "GB29-NWBK-6016-1331-9268-19": r"GB\d\d-[A-Z]{4}-\d{4}-\d{4}-\d{4}-\d\d",
        "id_4111111111111111": r"id_4\d{15}",
    }
    for text, style in styles.items():
        assert names.replace(text) != text, text
        assert re.fullmatch(style, names.replace(text)), (text, names.replace(text))
    for text in ("std::vector a::b 12:30:45", "12 345 67 8901 23", "1/2/3", "May 2020", "secret: everything", "99/99/99", "ratio 3:4:5"):
        assert names.replace(text) == text
    assert names.replace("31 December 1999")[-4:] == names.replace("1999-12-31")[:4]


def test_short_dates_and_letters_keep_apart():
    names = pseudonyms.Pseudonyms("key")
    days = [f"{d:02d}/{m:02d}/{y:02d}" for y in range(100) for m in range(1, 13) for d in range(13, 29)]
    assert len({names.replace(day) for day in days}) == len(days)
    assert len({names.replace(f"{c}@example.org") for c in "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"}) == 30
