"""Pseudonyms that keep the format of personal data and secrets.

Each value found is checked first (card numbers by their check digit, dates by the calendar, addresses by their
range) and then replaced by another value of the same format: its characters go through a keyed Feistel network
over numbers of just that many forms. That is a permutation, so equal values get equal pseudonyms in every
document, different values get different ones, and whoever has the key can undo it.

Letters stay letters of the same case, digits stay digits of their script and punctuation stays in place. Card numbers
get a valid check digit and dates remain dates. The words around a value are not changed. Null texts stay null.

Long numbers that are no valid card numbers, such as those of books, orders and times, stay, unless a word before them
says that they are an account's.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from graphmill.llm.columns import add_columns

ROUNDS = 8
REMEMBERED = 100_000

_DIGITS = "0123456789"
_SMALL = "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = {c: a for a in (_DIGITS, _SMALL, _SMALL.upper()) for c in a}

# What each kind looks like, most specific first.
_PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "assigned": r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?[^\s\"']{8,}",
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
    "account": (
        r"(?i:\b(?:account|acct|konto|kontonummer|cuenta|compte|rekening)\b)(?i:[ .:#-]{1,3}(?:number|no|nr|num|nummer)\b)?"
        r"[ .:#=-]{1,3}\d(?:[ -]?\d){5,18}(?!\w)"
    ),
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "date": r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\w-]|\.\d)",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w])",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
_EACH = {kind: re.compile(pattern) for kind, pattern in _PATTERNS.items()}
# First digits of card numbers, and how many digits such numbers have.
_ISSUED = re.compile(r"4(?:.{12}|.{15}|.{18})|3[47].{13}|3[0689].{12}|(?:5[0-9]|2[2-7]|35).{14}|6.{15,18}", re.S)
# Every pattern needs a digit, an @ or an assigned name; texts without any are passed on as they are.
_HINT = re.compile(r"\d|@|[=:]")


def _alphabet(c: str) -> str | None:
    """The characters that may take the place of `c`: letters A-Z of its case, or digits of its script."""
    if c in _ALPHABETS or not c.isdecimal():
        return _ALPHABETS.get(c)
    zero = ord(c) - unicodedata.decimal(c)
    return "".join(map(chr, range(zero, zero + 10)))


def check_digit(digits: str) -> int:
    """The Luhn digit that completes a number."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (2 if i % 2 == 0 else 1)
        total += n - 9 if n > 9 else n
    return -total % 10


class Pseudonymizer:
    """Keyed permutations of values within their format."""

    def __init__(self, key: bytes):
        self.key = key
        self.known: dict[tuple[str, str], str] = {}

    def permute(self, number: int, size: int, kind: str, undo: bool = False) -> int:
        """Send 0..size-1 to itself one to one. Results outside the range go round again until they fall inside."""
        if size < 2:
            return number
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        order = range(ROUNDS - 1, -1, -1) if undo else range(ROUNDS)
        while True:
            left, right = number >> half, number & mask
            for i in order:
                if undo:
                    left, right = right ^ self._mixed(i, left, size, kind, mask), left
                else:
                    left, right = right, left ^ self._mixed(i, right, size, kind, mask)
            number = (left << half) | right
            if number < size:
                return number

    def _mixed(self, turn: int, value: int, size: int, kind: str, mask: int) -> int:
        digest = hmac.new(self.key, f"{kind}|{size}|{turn}|{value}".encode(), hashlib.sha256).digest()
        while len(digest) * 8 < mask.bit_length():
            digest += hashlib.sha256(digest).digest()
        return int.from_bytes(digest, "big") & mask

    def characters(self, value: str, kind: str, undo: bool = False) -> str:
        """Permute the letters A-Z and the digits of a value as one mixed-base number; the rest stays."""
        number, size = 0, 1
        for c in value:
            if alphabet := _alphabet(c):
                number = number * len(alphabet) + alphabet.index(c)
                size *= len(alphabet)
        number = self.permute(number, size, kind, undo)
        out = []
        for c in reversed(value):
            if alphabet := _alphabet(c):
                number, at = divmod(number, len(alphabet))
                c = alphabet[at]
            out.append(c)
        return "".join(reversed(out))

    def replace(self, kind: str, value: str, undo: bool = False) -> str | None:
        """The pseudonym of a value, or None if it isn't valid for its kind."""
        return _KINDS[kind](self, kind, value, undo)

    def text(self, text: str) -> tuple[str, list[tuple[str, int]]]:
        """The text with pseudonyms, and kind and place (in characters) of each value replaced."""
        if not _HINT.search(text):
            return text, []
        out, found, at, start = [], [], 0, 0
        while m := _ANY.search(text, start):
            start = m.start() + 1  # what looks like one kind may hold a value of another
            for kind, value in _readings(text, m):
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                if (kind, value) not in self.known:
                    self.known[kind, value] = self.replace(kind, value)
                if (new := self.known[kind, value]) is not None:
                    out += [text[at : m.start()], new]
                    found.append((kind, m.start()))
                    at = start = m.start() + len(value)
                    break
        return "".join([*out, text[at:]]), found


def _readings(text: str, found: re.Match[str]) -> Iterator[tuple[str, str]]:
    """Kinds and values that may begin where `found` does: the longest of each kind, and then without its last groups."""
    for kind, pattern in _EACH.items():
        if m := pattern.match(text, found.start()):
            value = m[0]
            yield kind, value
            while kind in ("iban", "card") and (cut := max(value.rfind(" "), value.rfind("-"))) > 0:
                value = value[:cut]
                if pattern.fullmatch(value):
                    yield kind, value


def _email(p: Pseudonymizer, kind: str, value: str, undo: bool) -> str:
    name, _, host = value.partition("@")
    return f"{p.characters(name, kind, undo)}@{host}"


def _assigned(p: Pseudonymizer, kind: str, value: str, undo: bool) -> str:
    m = re.match(r"(\w+(?:-\w+)?\s*[=:]\s*[\"']?)(.*)", value, re.S)
    return m[1] + p.characters(m[2], kind, undo)


def _account(p: Pseudonymizer, kind: str, value: str, undo: bool) -> str:
    name = re.match(r"\D*", value)[0]
    return name + p.characters(value[len(name) :], kind, undo)


def _access_key(p: Pseudonymizer, kind: str, value: str, undo: bool) -> str:
    return value[:4] + p.characters(value[4:], kind, undo)


def _iban(p: Pseudonymizer, kind: str, value: str, undo: bool) -> str | None:
    bare = value.replace(" ", "")

    def rest(country: str, body: str) -> int:
        return int("".join(str(int(c, 36)) for c in body + country + "00")) % 97

    if len(bare) < 15 or (98 - rest(bare[:2], bare[4:])) % 97 != int(bare[2:4]) % 97:
        return None
    body = p.characters(bare[4:], f"{kind}{bare[:2]}", undo)
    new = iter(f"{bare[:2]}{98 - rest(bare[:2], body):02d}{body}")
    return "".join(c if c == " " else next(new) for c in value)


def _date(p: Pseudonymizer, kind: str, value: str, undo: bool) -> str | None:
    style = "%Y-%m-%d" if "-" in value else "%d.%m.%Y" if "." in value else None
    for form in [style] if style else ["%d/%m/%Y", "%m/%d/%Y"]:
        try:
            day = datetime.datetime.strptime(value, form).date().toordinal()
        except ValueError:
            continue
        year = datetime.date.fromordinal(day).year
        # Dates of 1900 to 2099 change among each other, and older or later ones within their century.
        century = (1900, 2099) if 1900 <= year <= 2099 else (max(year // 100 * 100, 1), year // 100 * 100 + 99)
        first, last = (datetime.date(y, *end).toordinal() for y, end in zip(century, [(1, 1), (12, 31)]))
        moved = datetime.date.fromordinal(first + p.permute(day - first, last - first + 1, kind, undo))
        return form.replace("%Y", f"{moved.year:04}").replace("%m", f"{moved.month:02}").replace("%d", f"{moved.day:02}")
    return None


def _address(p: Pseudonymizer, kind: str, value: str, undo: bool) -> str | None:
    parts = [int(x) for x in value.split(".")]
    if max(parts) > 255 or any(len(x) > 1 and x[0] == "0" for x in value.split(".")):
        return None
    number = p.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, kind, undo)
    return ".".join(map(str, number.to_bytes(4, "big")))


def _digits(p: Pseudonymizer, kind: str, value: str, undo: bool) -> str:
    return p.characters(value, kind, undo)


def _phone(p: Pseudonymizer, kind: str, value: str, undo: bool) -> str:
    country = re.match(r"(?:\+\d{1,3}(?=[ .(-]))?", value)[0]
    return country + p.characters(value[len(country) :], kind, undo)


def _card(p: Pseudonymizer, kind: str, value: str, undo: bool) -> str | None:
    digits = "".join(str(int(c)) for c in value if c.isdecimal())
    if int(digits[-1]) != check_digit(digits[:-1]) or not _ISSUED.fullmatch(digits):
        return None
    # The first two digits tell the issuer, and stay.
    body = digits[:2] + p.characters(digits[2:-1], f"{kind}{digits[:2]}", undo)
    new = iter(f"{body}{check_digit(body)}")
    return "".join(_alphabet(c)[int(next(new))] if c.isdecimal() else c for c in value)


_KINDS: dict[str, Callable[[Pseudonymizer, str, str, bool], str | None]] = {
    "email": _email, "assigned": _assigned, "account": _account, "access_key": _access_key, "iban": _iban, "date": _date, "address": _address,
    "social": _digits, "phone": _phone, "card": _card,
}


def pseudonymize(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Every row of `docs` with pseudonyms in its text, and the values' kinds and places in a column `replaced`."""

    shared: list[Pseudonymizer] = []

    def replace(column: pa.Array) -> list[pa.Array]:
        if not shared:
            shared.append(Pseudonymizer(key))
        done = [(None, []) if t is None else shared[0].text(t) for t in column.to_pylist()]
        found = [[{"kind": k, "position": at} for k, at in places] for _, places in done]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("position", pa.int32())]))
        return [pa.array([t for t, _ in done], pa.string()), pa.array(found, kind)]

    return add_columns(docs, text, replace, f"`{text}` string, replaced array<struct<kind:string,position:int>>")
