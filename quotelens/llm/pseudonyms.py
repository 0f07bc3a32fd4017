"""Format-preserving pseudonyms for personal data and secrets in texts.

Values are found by their pattern, validated (check digits, number ranges, the
calendar), turned into a number below the count of valid values of their
format, and permuted with a keyed Feistel network. The result is again a valid
value of the format, written with the original separators. The same key gives
the same pseudonym everywhere, also when a value is written in another style,
so documents stay linked; without the key the original can't be told.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)

#: Names of the months as dates are written in English (whole and short), German, French and Spanish.
MONTHS = [
    names.split()
    for names in (
        "January February March April May June July August September October November December",
        "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec",
        "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
        "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
        "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    )
]

VALUE = re.compile(
    r"""
    (?P<email>[^\W_][\w.%+-]*@(?:[^\W_](?:[\w-]*[^\W_])?\.)+[^\W\d_]{2,})
  | (?P<access_key>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)
  | \b(?i:password|passwd|pwd)\b["']?\s*[=:]\s*["']?(?P<password>[^\s"'<>]{7,}[^\s"'<>.,;:)])
  | \b(?i:secret|token|api[_-]?key)\b["']?\s*[=:]\s*["']?(?P<secret>[A-Za-z0-9+/_-]{8,})
  | (?P<iban>\b(?:[A-Z]{2}|[a-z]{2})[0-9]{2}(?:[ -]?[A-Za-z0-9]{4}){2,7}(?:[ -]?[A-Za-z0-9]{1,3})?\b)
  | (?P<ip6>(?<![\w:.])(?=[0-9A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:]))
  | (?P<ip>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9]))
  | (?P<day_last>(?<![\w-])(?:19|20)[0-9]{2}(?P<y_sep>[-/.])[0-9]{1,2}(?P=y_sep)[0-9]{1,2}(?=T[0-9]{2}:|(?![\w-])))
  | (?P<day_first>(?<![\w/.-])[0-9]{1,2}(?P<d_sep>[-/.])[0-9]{1,2}(?P=d_sep)(?:19|20)[0-9]{2}(?![\w-]))
  | (?P<short_day>(?<![\w/.-])[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}(?![\w/-]))
  | (?P<named_day>(?<![\w-])(?:[0-9]{1,2}\.?[ ](?:(?:de|of)[ ])?MONTH[ ](?:de[ ])?|MONTH[ ][0-9]{1,2},?[ ])(?:19|20)[0-9]{2}(?![\w-]))
  | (?P<social>(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|(?<![0-9][ ])[0-9]{3}[ ][0-9]{2}[ ][0-9]{4}(?![ ][0-9]))(?![\w-]))
  | (?P<phone>(?<![\w+])(?:
        \+1[ .-]?(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2})[ .-]?[2-9][0-9]{2}[ .-]?[0-9]{4}
      | (?:\([2-9][0-9]{2}\)[ .-]?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[ .-]?[0-9]{4}
      | [2-9][0-9]{2}[ ][2-9][0-9]{2}[ .-][0-9]{4}
    )(?!\w))
  | (?P<card>(?<![^\W_])(?<![+-])[0-9](?:[ -]?[0-9]){12,18}(?![^\W_]|-))
  | (?P<phone_abroad>(?<![\w+])\+[2-9][0-9]{0,2}(?:[ ./-]?\(?[0-9]+\)?){2,6}(?!\w))
    """.replace("MONTH", f"(?i:{'|'.join(sorted({m for names in MONTHS for m in names}, key=len, reverse=True))})"),
    re.VERBOSE,
)
#: How payment cards are written: a first group of four digits or more, then of three or more, the last of any length.
CARD = re.compile(r"(?:2[2-7]|[3-6][0-9])[0-9]{2,}(?:[ -][0-9]{3,})*(?:[ -][0-9]+)?|1[0-9]{3}[ -]?[0-9]{5}[ -]?[0-9]{6}")
#: Characters of an international bank account number by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
GROUP, NEXT_WORD = re.compile(r"[A-Za-z0-9]+"), re.compile(r"\W*\w+")
#: No value lacks these; texts without them need no closer look.
HINT = re.compile(r"[0-9@]|(?i:pass|secret|token|key)")


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    total = 0
    for i, digit in enumerate(reversed(payload)):
        value = int(digit) * (1 if i % 2 else 2)
        total += value - 9 if value > 9 else value
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an international bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def possible_values(kind: str, text: str, inside: bool) -> list[str]:
    """What of a found text can be the value: all of it, or less by its last groups.

    Those can be a neighbour, such as a card's security code. Part of a row of numbers, or one that
    starts ``inside`` such a row, must be written as cards are, or tables of numbers would be changed.
    """
    if kind not in ("iban", "card", "phone_abroad"):
        return [text]
    runs = [text[: group.end()] for group in GROUP.finditer(text)][::-1]
    if kind == "card":
        return [run for n, run in enumerate(runs) if not (n or inside) or CARD.fullmatch(run)]
    if kind == "iban":
        runs.sort(key=lambda run: len(re.sub("[ -]", "", run)) != IBAN_LENGTHS.get(run[:2].upper()))
    return runs


@lru_cache(4096)
def letters_near(letter: str) -> str | None:
    """Letters beyond ASCII of the same case and script as one: those around it in Unicode."""
    if letter.isascii() or not letter.isalpha():
        return None
    block = ord(letter) & ~31
    return "".join(c for c in map(chr, range(block, block + 32)) if c.isalpha() and c.islower() == letter.islower())


class Pseudonyms:
    """Replaces values by pseudonyms under one secret key."""

    def __init__(self, key: str, rounds: int = 10):
        self.key, self.rounds = hashlib.sha256(key.encode()).digest(), rounds
        self.permute = lru_cache(100_000)(self._permute)

    def _permute(self, value: int, count: int, kind: str) -> int:
        """A keyed permutation of 0..count-1: Feistel rounds on a grid of at least ``count``
        cells, repeated while the result lies outside."""
        if count < 2:
            return value
        rows = math.isqrt(count - 1) + 1
        columns = -(-count // rows)
        size = (count.bit_length() + 7) // 8 + 8
        found = value
        while True:
            high, low = divmod(found, rows)
            for n in range(self.rounds):
                half = low if n % 2 else high
                said = f"{kind}|{count}|{n}|{half}".encode()
                mixed = int.from_bytes(hashlib.shake_256(self.key + said).digest(size), "big")
                if n % 2:
                    high = (high + mixed) % columns
                else:
                    low = (low + mixed) % rows
            found = high * rows + low
            if found < count:
                return found

    def letters(self, text: str, kind: str, hexadecimal: bool = False) -> str:
        """Permute letters and digits, each within its class; other characters stay."""
        alphabets = ("0123456789abcdef",) if hexadecimal else (LOWER, UPPER, DIGITS)
        classes = [next((a for a in alphabets if c in a), None if hexadecimal else letters_near(c)) for c in text]
        value, count = 0, 1
        for c, alphabet in zip(text, classes):
            if alphabet:
                value, count = value * len(alphabet) + alphabet.index(c), count * len(alphabet)
        shape = "".join(a[0] + str(len(a)) if a and not a.isascii() else str(len(a)) if a else "-" for a in classes)
        value, out = self.permute(value, count, f"{kind}|{shape}"), []
        for c, alphabet in zip(reversed(text), reversed(classes)):
            if alphabet:
                value, at = divmod(value, len(alphabet))
                c = alphabet[at]
            out.append(c)
        return "".join(reversed(out))

    def number(self, digits: str, kind: str) -> str:
        return str(self.permute(int(digits), 10 ** len(digits), kind)).zfill(len(digits)) if digits else ""

    def email(self, text: str) -> str:
        name, _, host = text.lower().rpartition("@")
        labels, _, top = host.rpartition(".")
        return f"{self.letters(name, 'mailbox')}@{self.letters(labels, 'host')}.{top}"

    def access_key(self, text: str) -> str:
        return text[:4] + self.letters(text[4:], "access key")

    def secret(self, text: str) -> str | None:
        if not any(c in DIGITS for c in text):  # an ordinary word
            return None
        return self.letters(text, "secret", hexadecimal=not set(text) - set("0123456789abcdef"))

    def password(self, text: str) -> str:
        return self.letters(text, "secret")

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if len(digits) < 13 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        payload = digits[0] + self.number(digits[1:-1], "card")
        return _refill(text, payload + luhn_digit(payload))

    def iban(self, text: str) -> str | None:
        plain = re.sub("[ -]", "", text).upper()
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if not 15 <= len(plain) <= 34 or iban_check(country, account) != check:
            return None
        account = self.letters(account, f"account {country}")
        new = country + iban_check(country, account) + account
        return _refill(text, new if text[:2].isupper() else new.lower())

    def ip6(self, text: str) -> str | None:
        try:
            ipaddress.IPv6Address(text)
        except ValueError:
            return None
        new = self.letters(text.lower(), "ip6", hexadecimal=True)
        return new.upper() if text.isupper() else new

    def ip(self, text: str) -> str | None:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        value = self.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
        return ".".join(map(str, value.to_bytes(4, "big")))

    def social(self, text: str) -> str | None:
        area, group, serial = map(int, re.split("[ -]", text))
        if not 0 < area < 900 or area == 666 or not group or not serial:
            return None
        areas = area - 1 - (area > 666)
        value = self.permute((areas * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, "social")
        rest, serial = divmod(value, 9999)
        areas, group = divmod(rest, 99)
        return _refill(text, f"{areas + 1 + (areas >= 665):03d}{group + 1:02d}{serial + 1:04d}")

    def phone(self, text: str) -> str:
        digits = re.sub(r"\D", "", text)[-10:]
        value = (int(digits[:3]) - 200) * 800 + int(digits[3:6]) - 200
        value = self.permute(value * 10_000 + int(digits[6:]), 800 * 800 * 10_000, "phone")
        codes, line = divmod(value, 10_000)
        area, exchange = divmod(codes, 800)
        lead = re.sub(r"\D", "", text)[:-10]
        return _refill(text, f"{lead}{area + 200}{exchange + 200}{line:04d}")

    def phone_abroad(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if not 9 <= len(digits) <= 15:
            return None
        return _refill(text, digits[:3] + self.number(digits[3:], f"phone {digits[:3]}"))

    def day(self, year: str, month: str, day: str) -> dt.date | None:
        try:
            value = dt.date(int(year), int(month), int(day))
        except ValueError:
            return None
        days = (LAST_DAY - FIRST_DAY).days + 1
        return FIRST_DAY + dt.timedelta(self.permute((value - FIRST_DAY).days, days, "day"))

    def day_last(self, text: str) -> str | None:
        separator = text[4]
        found = self.day(*text.split(separator))
        return _written([f"{found:%Y}", f"{found:%m}", f"{found:%d}"], text, separator) if found else None

    def day_first(self, text: str) -> str | None:
        separator = text[-5]
        first, second, year = text.split(separator)
        found = self.day(year, second, first)
        if found:
            return _written([f"{found:%d}", f"{found:%m}", f"{found:%Y}"], text, separator)
        found = self.day(year, first, second)
        return _written([f"{found:%m}", f"{found:%d}", f"{found:%Y}"], text, separator) if found else None

    def short_day(self, text: str) -> str | None:
        """A date with a year of two digits, from 1950 to 2049; its pseudonym is one, too."""
        first, second, year = text.split("/")
        start, days = dt.date(1950, 1, 1), 36525
        for day, month, order in ((first, second, "%d %m %y"), (second, first, "%m %d %y")):
            try:
                value = dt.date(int(year) + (1900 if int(year) >= 50 else 2000), int(month), int(day))
            except ValueError:
                continue
            found = start + dt.timedelta(self.permute((value - start).days, days, "short day"))
            return _written(found.strftime(order).split(), text, "/")
        return None

    def named_day(self, text: str) -> str | None:
        """A date with the month's name, written with another of the same language."""
        name = next(word for word in re.findall(r"[^\W\d_]+", text) if word.lower() not in ("de", "of"))
        names = next(names for names in MONTHS if name.lower() in map(str.lower, names))
        day, year = re.findall("[0-9]+", text)
        found = self.day(year, str(1 + [n.lower() for n in names].index(name.lower())), day)
        if not found:
            return None
        other = names[found.month - 1]
        other = other.upper() if name.isupper() else other.lower() if name.islower() else other[0].upper() + other[1:]
        numbers = iter([f"{found:%d}" if day[0] == "0" else str(found.day), f"{found:%Y}"])
        return re.sub("[0-9]+", lambda _: next(numbers), text.replace(name, other))

    def replace(self, text: str) -> str:
        """The text with every valid value replaced; everything else stays as it is."""
        if not HINT.search(text):
            return text

        out, done, at, tried = [], 0, 0, 0
        while found := VALUE.search(text, at):
            kind = found.lastgroup
            start, end = found.span(kind)
            for value in possible_values(kind, found[kind], start < tried):
                new = getattr(self, kind)(value)
                if new is not None:
                    out += text[done:start], new
                    done = at = start + len(value)
                    break
            else:  # another value can start within the text that is none
                at = NEXT_WORD.match(text, found.start()).end()
            tried = end
        return "".join([*out, text[done:]])


def _written(parts: list[str], text: str, separator: str) -> str:
    """Parts of a date, without leading zeros if the original goes without them."""
    bare = any(len(part) == 1 for part in text.split(separator))
    return separator.join(part.lstrip("0") if bare else part for part in parts)


def _refill(text: str, symbols: str) -> str:
    """Write symbols over the letters and digits of a text, from its end, keeping separators."""
    left, out = list(symbols), []
    for c in reversed(text):
        out.append(left.pop() if c.isalnum() else c)
    return "".join(reversed(out))


def pseudonymised(text: Column, key: str) -> Column:
    """A text column with personal data and secrets replaced; null stays null."""

    @F.arrow_udf("string")
    def replaced(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = Pseudonyms(key)
        for column in columns:
            yield pa.array((None if (t := x.as_py()) is None else names.replace(t) for x in column), pa.string(), size=len(column))

    return replaced(text)
