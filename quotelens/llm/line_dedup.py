"""Removing lines that repeat, exactly or nearly, across a corpus.

A line goes if an earlier line of the corpus (by doc_id, then place) is the same
or at most a few edits away with the same numbers; lines that differ in a number,
such as table rows or dated entries, say different things. Exact repeats are
found by a hash. For near ones, each distinct line is cut into one segment more
than edits are allowed, so one segment of any near line is intact. Lines are
indexed by their segments; a line looks up, for each length a near line can have, the few substrings that could
be one of its segments. Lines that meet are verified by their edit distance,
computed within a narrow band with bit operations, one step per character.

Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """``body(value)``, with the value computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Is the edit distance of two texts at most ``edits``? Characters are code points.

    The differences between neighbouring cells of the distance table, in a band of
    ``2 * edits + 1`` rows around the diagonal, are bits of two numbers. One pass over ``b``
    updates them and keeps the distance at the band's lower edge, later in the last row.
    """
    width = 2 * edits + 1
    mask, number = F.lit((1 << width) - 1).cast("long"), lambda x: F.lit(x).cast("long")
    every = lambda text: F.regexp_extract_all(text, F.lit("(?s)."), 0)
    flip = lambda x: x.bitwiseXOR(mask)
    bit = lambda bits, at: F.when(bits.bitwiseAND(F.call_function("shiftleft", number(1), at)) != 0, 1).otherwise(0)

    def distance(left: Column, right: Column) -> Column:
        length = F.size(left)

        def step(state: Column, j: Column) -> Column:
            here = let(F.get(right, j - 1), lambda c: sum((F.when(F.get(left, j - edits + t - 1) == c, number(1 << t)).otherwise(number(0)) for t in range(1, width)), F.when(F.get(left, j - edits - 1) == c, number(1)).otherwise(number(0))))

            def moved(diagonal: Column) -> Column:
                up, down = state.down.bitwiseOR(flip(state.up.bitwiseOR(diagonal))), state.up.bitwiseAND(diagonal)
                after = F.shiftrightunsigned(diagonal, 1)
                edge = F.when(j + edits <= length, 1 - bit(diagonal, F.lit(2 * edits))).otherwise(bit(up, length - j + edits) - bit(down, length - j + edits))
                return let(
                    up,
                    lambda u: F.struct(
                        down.bitwiseOR(flip(after.bitwiseOR(u))).alias("up"), after.bitwiseAND(u).alias("down"), (state.score + edge).alias("score")
                    ),
                )

            same = let(here.bitwiseOR(state.down), lambda x: ((x.bitwiseAND(state.up) + state.up).bitwiseXOR(state.up)).bitwiseOR(x).bitwiseAND(mask))
            return F.when(state.score > 3 * edits, state).otherwise(let(same, moved))

        start = F.struct(number(((1 << width) - 1) ^ ((1 << edits) - 1)).alias("up"), number(0).alias("down"), F.lit(edits).alias("score"))
        return F.aggregate(F.sequence(F.lit(1), F.size(right)), start, step, lambda s: s.score)

    near = F.abs(F.char_length(a) - F.char_length(b)) <= edits
    long_enough = F.least(F.char_length(a), F.char_length(b)) > edits
    banded = let(every(a), lambda x: let(every(b), lambda y: distance(x, y))) <= edits
    return near & F.when(long_enough, banded).otherwise(F.levenshtein(a, b) <= edits)


def letter_counts(line: Column, letters: str = "etaoinrsdlhucgwb") -> Column:
    """How often each of sixteen frequent letters occurs, modulo 16, as the digits of a long.

    Each letter is taken out before the next one is counted, so the text gets shorter on the way.
    """
    counts, rest = F.lit(0).cast("long"), line
    for i, letter in enumerate(letters):
        fewer = F.replace(rest, F.lit(letter))
        count = (F.octet_length(rest) - F.octet_length(fewer)).cast("long").bitwiseAND(F.lit(15).cast("long"))
        counts, rest = counts + F.shiftleft(count, 4 * i), fewer
    return counts


def letters_apart(a: Column, b: Column) -> Column:
    """By how much two texts' letter counts differ at least; an edit changes two counts by one at most."""

    def apart(i: int) -> Column:
        one, two = (F.shiftrightunsigned(x, 4 * i).bitwiseAND(F.lit(15).cast("long")) for x in (a, b))
        return F.least(F.abs(one - two), 16 - F.abs(one - two))

    return sum((apart(i) for i in range(1, 16)), apart(0))


def numbers_key(line: Column) -> Column:
    """A hash of the numbers in a line, in their order."""
    return F.xxhash64(F.array_join(F.regexp_extract_all(line, F.lit(r"\p{Nd}+"), 0), " "))


def with_segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """Lines (line, numbers and other columns) once for each of their keys, with key and looks.

    Those without ``looks`` index the line by its segments. Under all of them it finds near lines
    that are indexed and not longer.

    For a line shorter by ``d`` whose segment ``i`` is intact, edits before and after that segment
    bound how far it can have moved: it lies within ``i`` places, and as many as remain behind it.
    ``numbers``, a hash of the line's numbers, is part of each key, so lines with different ones never meet.

    The places to look at are rows, not columns: one short expression makes all keys. Spelt out for
    every place, it grows beyond the size up to which the JVM compiles a method.
    """
    parts = edits + 1
    places = [
        F.struct(F.lit(d).alias("shorter"), F.lit(i).alias("segment"), F.lit(s).alias("shift"))
        for d in range(parts)
        for i in range(parts)
        for s in range(max(-i, d - (edits - i)), min(i, d + edits - i) + 1)
    ]
    placed = lines.withColumn("size", F.char_length("line")).select("*", F.inline(F.array(*places)))
    segment, length = F.col("segment"), F.col("size") - F.col("shorter")
    larger = length % parts  # so many segments, the last ones, have one more character
    base = ((length - larger) / parts).cast("int")
    start = segment * base + F.greatest(F.lit(0), segment - parts + larger) + F.col("shift") + 1
    width = base + F.when(segment >= parts - larger, 1).otherwise(0)
    # where each character is one byte, bytes are cut out faster, with the same keys
    one_byte = F.col("size") == F.octet_length("line")
    cut = F.when(one_byte, F.substr(F.col("line").cast("binary"), start, width)).otherwise(F.substr("line", start, width).cast("binary"))
    looks = (F.col("shorter") > 0) | (F.col("shift") != 0)
    keyed = placed.withColumns({"key": F.xxhash64(segment, length, "numbers", cut), "looks": looks})
    return keyed.drop("size", "shorter", "segment", "shift")


def without_repeated_lines(docs: DataFrame, edits: int = 2, least_chars: int = 20) -> DataFrame:
    """Texts without the lines that repeat an earlier one.

    ``docs`` has doc_id (unique) and text. Lines end at a line feed; those of fewer than
    ``least_chars`` characters always stay; edits insert, remove or replace one character.
    Returns doc_id, text, n_lines and n_removed. A null text counts as empty; rows without a doc_id are left out. A text may become empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")
    lines = F.split("text", "\n")
    spread = texts.select("doc_id", F.posexplode(lines).alias("pos", "line")).filter(F.char_length("line") >= least_chars)
    first = (
        spread.select(F.xxhash64("line").alias("h"), F.hash("line").alias("g"), F.struct("doc_id", "pos").alias("at"))
        .groupBy("h", "g")
        .agg(F.min("at").alias("at"))
        .groupBy(F.col("at.doc_id").alias("doc_id"))
        .agg(F.array_sort(F.collect_list("at.pos")).alias("firsts"))
    )
    picked = let(lines, lambda all_lines: F.transform("firsts", lambda p: F.struct(p.alias("pos"), F.get(all_lines, p).alias("line"))))
    distinct = texts.join(first, "doc_id").select("doc_id", F.explode(picked).alias("at")).select("doc_id", "at.pos", "at.line")
    described = distinct.select(
        F.struct("doc_id", "pos").alias("at"), "line", letter_counts(F.col("line")).alias("letters"), numbers_key(F.col("line")).alias("numbers")
    )
    keyed = with_segment_keys(described, edits).select("at", "letters", "key", "looks")
    late, early = keyed.alias("late"), keyed.alias("early")
    indexed = ~(F.col("late.looks") & F.col("early.looks"))
    alike = letters_apart(F.col("late.letters"), F.col("early.letters")) <= 2 * edits
    met = late.join(early, (F.col("late.key") == F.col("early.key")) & (F.col("late.at") > F.col("early.at")) & indexed & alike)
    met = met.select(F.col("late.at").alias("late"), F.col("early.at").alias("early")).distinct()
    line_at = lambda end: F.get(F.split("text", "\n"), F.col(f"{end}.pos"))
    for end in ("late", "early"):
        met = met.join(texts, F.col(f"{end}.doc_id") == F.col("doc_id")).withColumn(f"{end}_line", line_at(end)).drop("doc_id", "text")
    near = met.filter(within_edits(F.col("late_line"), F.col("early_line"), edits))
    near = near.groupBy(F.col("late.doc_id").alias("doc_id")).agg(F.collect_set("late.pos").alias("nears"))

    none = F.array().cast("array<int>")

    def cleaned(all_lines: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(all_lines) - 1)
        long = F.filter(places, lambda i: F.char_length(F.get(all_lines, i)) >= least_chars)
        stay = F.array_except(F.coalesce("firsts", F.lit(none)), F.coalesce("nears", F.lit(none)))
        kept = F.array_except(places, F.array_except(long, stay))
        return let(kept, lambda k: F.struct(F.array_join(F.transform(k, lambda i: F.get(all_lines, i)), "\n").alias("text"), F.size(all_lines).alias("n"), F.size(k).alias("kept")))

    joined = texts.join(first, "doc_id", "left").join(near, "doc_id", "left")
    return joined.select("doc_id", let(lines, cleaned).alias("new")).select(
        "doc_id", "new.text", F.col("new.n").cast("long").alias("n_lines"), (F.col("new.n") - F.col("new.kept")).cast("long").alias("n_removed")
    )
