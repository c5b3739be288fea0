"""Replace personal numbers, dates and addresses by format-preserving pseudonyms.

Each validated value is split into a format (length, separators, letter case,
prefix) and a vector of symbols.  A keyed Feistel network permutes all vectors of
that format, so equal values get equal pseudonyms in every document, different
values stay different, and nobody without the key can go back.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.llm.words import slices
from audra.sources.tables import read_table

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)


class Permutation:
    """Keyed permutations of symbol vectors; ``radices`` gives each position's number of symbols."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _network(self, halves: list[int], sizes: tuple[int, int], tweak: bytes, back: bool) -> list[int]:
        for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
            side = k % 2
            data = b"%b|%d|%d" % (tweak, k, halves[1 - side])
            step = int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=48).digest(), "little")
            halves[side] = (halves[side] + (-step if back else step)) % sizes[side]
        return halves

    def apply(self, values: list[int], radices: list[int], tweak: str) -> list[int]:
        """The vector's pseudonym, which is never the vector itself.

        The network takes the vector to a number, the next number goes back through the inverse network.
        """
        middle = len(values) // 2
        sizes = prod(radices[:middle]), prod(radices[middle:])
        name = f"{tweak}|{radices}".encode()
        halves = []
        for lo, hi in ((0, middle), (middle, len(values))):
            number = 0
            for value, radix in zip(values[lo:hi], radices[lo:hi], strict=True):
                number = number * radix + value
            halves.append(number)
        a, b = self._network(halves, sizes, name, back=False)
        number = (a * sizes[1] + b + 1) % (sizes[0] * sizes[1])
        out = []
        for number, lo, hi in zip(self._network(list(divmod(number, sizes[1])), sizes, name, back=True), (0, middle), (middle, len(values)), strict=True):
            part = []
            for radix in reversed(radices[lo:hi]):
                number, value = divmod(number, radix)
                part.append(value)
            out += reversed(part)
        return out

    def text(self, value: str, tweak: str) -> str:
        """``value`` with digits, small and capital letters permuted within their own kind; the rest stays."""
        kinds = [(ord("0"), 10) if "0" <= c <= "9" else (ord("a"), 26) if "a" <= c <= "z" else (ord("A"), 26) if "A" <= c <= "Z" else None for c in value]
        places = [k for k, kind in enumerate(kinds) if kind]
        new = self.apply([ord(value[k]) - kinds[k][0] for k in places], [kinds[k][1] for k in places], tweak)
        out = list(value)
        for k, symbol in zip(places, new, strict=True):
            out[k] = chr(kinds[k][0] + symbol)
        return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit after ``digits``."""
    total = sum(sum(divmod(int(c) * (2 - k % 2), 10)) for k, c in enumerate(reversed(digits)))
    return str(-total % 10)


def _email(found: re.Match, keyed: Permutation) -> str:
    user, at, host = found[0].rpartition("@")
    return keyed.text(user, "email|" + host.lower()) + at + host


def find_cards(text: str) -> Iterator[re.Match]:
    """Valid card numbers, also where other numbers stand beside them.

    Of overlapping candidates, those grouped as on cards come first, then longer ones.
    """
    for run in DIGIT_RUN.finditer(text):
        groups = [found.span() for found in re.finditer(r"[0-9]+", run[0])]
        valid = []
        inner = run.start() > 0 and text[run.start() - 1] in ".+-"  # a fraction, a phone number or part of a name
        for k, (begin, _) in enumerate(groups):
            if k == 0 and inner:
                continue
            digits = ""
            for first, end in groups[k:]:
                digits += run[0][first:end]
                if len(digits) > 19:
                    break
                if len(digits) >= 13 and luhn_digit(digits[:-1]) == digits[-1]:
                    valid.append((not CARD_GROUPS.fullmatch(run[0], begin, end), -len(digits), begin, end))
        free = np.ones(len(run[0]), bool)
        for _, _, begin, end in sorted(valid):
            if free[begin:end].all():
                free[begin:end] = False
                yield ANY.match(text, run.start() + begin, run.start() + end)


def _card(found: re.Match, keyed: Permutation) -> str:
    digits = re.sub(r"\D", "", found[0])
    new = keyed.text(digits[:-1], "card")
    left = iter(new + luhn_digit(new))
    return re.sub(r"\d", lambda _: next(left), found[0])


def _address(found: re.Match, keyed: Permutation) -> str | None:
    try:
        parts = list(ipaddress.IPv4Address(found[0]).packed)
    except ValueError:
        return None
    return ".".join(map(str, keyed.apply(parts, [256] * 4, "ipv4")))


def _phone(found: re.Match, keyed: Permutation) -> str | None:
    country = re.match(r"\+\d{1,3}(?=\D)|", found[0])[0]
    own = found[0][len(country) :]
    if not 7 <= len(re.sub(r"\D", "", own)) <= 15:
        return None
    digits = iter(keyed.text(re.sub(r"\D", "", own), "phone|" + country))
    return country + re.sub(r"\d", lambda _: next(digits), own)


def _social(found: re.Match, keyed: Permutation) -> str:
    return keyed.text(found[0], "social")


def _secret(found: re.Match, keyed: Permutation) -> str:
    return found["name"] + keyed.text(found["value"], "secret")


def _iban(found: re.Match, keyed: Permutation) -> str | None:
    plain = found[0].replace(" ", "")
    number = lambda text: int("".join(str(int(c, 36)) for c in text))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    own = keyed.text(plain[4:], "iban|" + plain[:2])
    symbols = iter(f"{plain[:2]}{98 - number(own + plain[:2] + '00') % 97:02d}{own}")
    return re.sub(r"\S", lambda _: next(symbols), found[0])


def _date(found: re.Match, keyed: Permutation) -> str | None:
    parts = [found["y"], found["m"], found["d"]] if found["y"] else [found["y2"], found["m2"], found["d2"]]
    try:
        day = date(*map(int, parts))
    except ValueError:
        return None
    span = (LAST_DAY - FIRST_DAY).days + 1
    number = (day - FIRST_DAY).days
    if not 0 <= number < span:
        return None
    side = isqrt(span) + 1
    while True:  # the square is a little larger than the calendar; days outside it are permuted on
        high, low = keyed.apply(list(divmod(number, side)), [side, side], "date")
        number = high * side + low
        if number < span:
            break
    new = FIRST_DAY + timedelta(number)
    mark = re.search(r"\D", found[0])[0]
    return new.strftime(f"%Y{mark}%m{mark}%d" if found["y"] else f"%d{mark}%m{mark}%Y")


# Kinds in the order in which they are tried at a place: name, pattern, and the
# function that validates a value and gives its pseudonym (None: leave it).
KINDS: list[tuple[str, str, Callable[[re.Match, Permutation], str | None]]] = [
    ("secret", r"""(?P<name>\b(?:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}["']?)(?P<value>[A-Za-z0-9_/+-]*[A-Za-z0-9][A-Za-z0-9_/+-]*)""", _secret),
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{0,63}[A-Za-z0-9][._%+-]{0,3}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", _address),
    ("date", r"(?<![\d/.-])(?:(?P<y>\d{4})(?P<s>[-/.])(?P<m>\d{2})(?P=s)(?P<d>\d{2})|(?P<d2>\d{2})(?P<t>[-/.])(?P<m2>\d{2})(?P=t)(?P<y2>\d{4}))(?![\d/-]|\.\d)", _date),
    ("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    ("card", r"(?<!\d)\d(?:[ -]?\d){12,}", _card),
    ("social", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social),
    ("phone", r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?![\w-])", _phone),
]
FINDERS = [(name, re.compile(pattern, re.ASCII | (re.IGNORECASE if name == "secret" else 0)), replace) for name, pattern, replace in KINDS]
DIGIT_RUN = next(finder for name, finder, _ in FINDERS if name == "card")
CARD_GROUPS = re.compile(r"[0-9]+|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}(?:\1[0-9]{1,3})?|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}")
ANY = re.compile(r".+")


def splice(text: str, parts: list[tuple[int, int, str]]) -> str:
    """``text`` with each part (begin, end, new) replaced."""
    out, at = [], 0
    for begin, end, new in sorted(parts):
        out += [text[at:begin], new]
        at = end
    return "".join([*out, text[at:]])


def pseudonymise(text: str, keyed: Permutation) -> tuple[str, dict[str, int]]:
    """``text`` with pseudonyms, and how many values of each kind it held."""
    taken: list[tuple[int, int, str]] = []
    counts: dict[str, int] = {}
    for name, finder, replace in FINDERS:
        # Values found so far end a run of digits.
        cards = name == "card" and finder.search(text)
        for found in find_cards(splice(text, [(a, b, "\n" * (b - a)) for a, b, _ in taken])) if cards else finder.finditer(text):
            if all(found.end() <= begin or found.start() >= end for begin, end, _ in taken):
                new = replace(found, keyed)
                if new is not None:
                    taken.append((found.start(), found.end(), new))
                    counts[name] = counts.get(name, 0) + 1
    return splice(text, taken), counts


def pseudonymise_documents(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``docs`` as a struct ``document``, its text with pseudonyms, and the number of values replaced by kind.

    Pass the same secret ``key`` to keep pseudonyms linked over several runs; without one each call draws its own.
    A null text stays null; every row is treated on its own.
    """
    secret = key or secrets.token_bytes(32)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed = Permutation(secret)
        sign = np.isin(np.arange(256), list(b"0123456789@=:"))
        for rows, texts in slices(batches):
            signs = np.concatenate([[0], np.cumsum(sign[texts.data])])[texts.offsets]
            column = rows.column("text").to_pylist()
            counts: list[list[tuple[str, int]]] = [[] for _ in column]
            for k in np.flatnonzero(np.diff(signs)):
                column[k], found = pseudonymise(column[k], keyed)
                counts[k] = list(found.items())
            yield pa.RecordBatch.from_arrays([rows.column("document"), pa.array(column, pa.string()), pa.array(counts, pa.map_(pa.string(), pa.int64()))], ["document", "text", "replaced"])

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("document"), "text")
    return rows.mapInArrow(replace, f"document {rows.schema['document'].dataType.simpleString()}, text string, replaced map<string,long>")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced.

    The key comes from the setting spark.audra.pseudonymKey, where that is set.
    """
    key = spark.conf.get("spark.audra.pseudonymKey", "")
    done = pseudonymise_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), key.encode() or None)
    return done.select("document.doc_id", "text", "replaced")
