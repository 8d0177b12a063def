"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value that passes its kind's check (check digits, calendar, number plan) is
written as a number in mixed radix and sent through a keyed Feistel network
over exactly the values of that format. Results that fail the check go through
again until one passes, which is still a permutation of the valid values. So a
pseudonym looks and validates like the original, and equal values get equal
pseudonyms in all documents, however they are spaced or punctuated.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_REMEMBERED = 100_000
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # up to 2099-12-31


def feistel(value: int, left: int, right: int, key: bytes, tweak: str) -> int:
    """A permutation of 0 .. left * right - 1: each half is shifted in turn by a keyed hash of the other."""
    a, b = divmod(value, right)
    for k in range(ROUNDS):
        other, size = (b, left) if k % 2 == 0 else (a, right)
        shift = int.from_bytes(hashlib.blake2b(f"{tweak}/{left}/{right}/{k}/{other}".encode(), key=key, digest_size=64).digest()) % size
        if k % 2 == 0:
            a = (a + shift) % left
        else:
            b = (b + shift) % right
    return a * right + b


def _classes(text: str) -> list[str]:
    """What each character may turn into; empty where it stays."""
    return ["0123456789" if c in "0123456789" else "abcdefghijklmnopqrstuvwxyz" if "a" <= c <= "z" else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if "A" <= c <= "Z" else "" for c in text]


def permute_text(text: str, valid: Callable[[str], bool], key: bytes, kind: str) -> str:
    """Another valid text with digits for digits and letters for letters."""
    classes = _classes(text)
    sizes = [len(c) for c in classes if c]
    if not sizes:
        return text
    left, right = prod(sizes[:len(sizes) // 2]), prod(sizes[len(sizes) // 2:])
    tweak = kind + "/" + "".join("." if not c else c[0] for c in classes)
    while True:
        value = 0
        for c, own in zip(text, classes, strict=True):
            value = value * len(own) + own.index(c) if own else value
        value, out = feistel(value, left, right, key, tweak), []
        for c, own in zip(reversed(text), reversed(classes), strict=True):
            if own:
                value, at = divmod(value, len(own))
                c = own[at]
            out.append(c)
        text = "".join(reversed(out))
        if valid(text):
            return text


def luhn(digits: str) -> bool:
    doubled = [int(c) for c in reversed(digits)]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(doubled)) % 10 == 0


# First and last four digits that card numbers begin with, by issuer: Mastercard, Diners Club, JCB, American Express,
# Diners Club, Visa, Maestro and Mastercard, then Maestro, Discover and UnionPay.
_ISSUERS = [(2221, 2720), (3000, 3059), (3400, 3499), (3528, 3589), (3600, 3799), (3800, 3999), (4000, 4999), (5000, 5899), (6000, 6999)]

# Characters of a bank account number in each country that has them.
_ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22,
    "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28,
    "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24,
    "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31,
    "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}


def _card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and any(a <= int(digits[:4]) <= b for a, b in _ISSUERS) and luhn(digits)


def _account(text: str) -> bool:
    """International bank account number, whose rearranged value is 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _phone(digits: str) -> bool:
    """Ten digits of the North American plan, or another country's number after a plus sign."""
    return digits[0] in "23456789" and digits[3] in "23456789" if len(digits) == 10 else 7 <= len(digits) <= 15 and digits[0] != "0"


def _social(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


_EMAIL = re.compile(r"(?<![\w.%+-])([A-Za-z0-9][A-Za-z0-9._%+-]*)@((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})")
_KINDS = {
    "account": [r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,28}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)"],
    "year_first": [r"\d{4}[-/.]\d{1,2}[-/.]\d{1,2}(?![\w-])"],
    "year_last": [r"\d{1,2}[-/.]\d{1,2}[-/.]\d{4}(?![\w-])"],
    "address": [r"\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"],
    "social": [r"\d{3}-\d{2}-\d{4}(?![\w-])"],
    # As issuers print them: unbroken, or in groups with one sign between all.
    "card": [r"\d{13,19}(?!\w)"] + [form.replace("_", sign) for sign in " -" for form in (
        r"\d{4}_\d{4}_\d{4}_\d{4}(?!\w)", r"\d{4}_\d{6}_\d{4,5}(?!\w)", r"\d{4}_\d{4}_\d{4}_\d{4}_\d{3}(?!\w)")],
    "phone": [r"(?:\+?1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]?\d{4}(?![\w-])", r"(?:\+?1[ -])?\d{3}[ -]\d{3}-\d{4}(?![\w-])", r"(?:\+?1[ .])?\d{3}\.\d{3}\.\d{4}(?![\w-])",
              r"(?:\+?1 )?\d{3} \d{3} \d{4}(?![\w-])", r"\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?![\w-])"],
}
"""How each kind of value is written, the likelier form first."""
_NUMBER = re.compile(r"(?<![\w.])(?:" + "|".join(f"(?P<{kind}>{'|'.join(forms)})" for kind, forms in _KINDS.items()) + ")")
_FORMS = {kind: [re.compile(form) for form in forms] for kind, forms in _KINDS.items()}


def _account_part(text: str) -> str:
    """As much of ``text`` as an account number of its country has; nothing if that isn't a whole number of groups."""
    length = _ACCOUNT_LENGTHS.get(text[:2], 0)
    end = length + (length - 1) // 4 if " " in text else length
    return text[:end] if end == len(text) or text[end:end + 1] == " " else ""


def _in_row(text: str, start: int, end: int) -> bool:
    """Whether two or more numbers stand right before or after a value in groups, as in a table."""
    return bool(re.search(r"[ -]", text[start:end]) and (re.search(r"\d[ -]\d+[ -]$", text[max(0, start - 20):start]) or re.match(r"[ -]\d+[ -]\d", text[end:end + 20])))


def _readings(match: re.Match) -> Iterator[tuple[str, str]]:
    """Kind and text of every value that may begin where ``match`` does."""
    for kind in list(_KINDS)[list(_KINDS).index(match.lastgroup):]:
        for form in _FORMS[kind]:
            if found := form.match(match.string, match.start()):
                value = _account_part(found[0]) if kind == "account" else found[0]
                if not value or kind in ("card", "phone") and found[0][0] != "+" and _in_row(match.string, *found.span()):
                    continue
                yield kind, value
                if kind == "phone":
                    # More digits after a number can look like its last groups.
                    yield from ((kind, value[:m.start()]) for m in reversed(list(re.finditer("[ -]", value))) if form.fullmatch(match.string, match.start(), match.start() + m.start()))


class Pseudonyms:
    """Replaces personal values in texts, one key for all."""

    def __init__(self, key: bytes):
        self.key = key
        self.known: dict[tuple[str, str], str] = {}

    def _permuted(self, kind: str, value: str, valid: Callable[[str], bool]) -> str:
        out = self.known.get((kind, value))
        if out is None:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            out = self.known[kind, value] = permute_text(value, valid, self.key, kind)
        return out

    def _date(self, text: str, year_first: bool) -> str | None:
        numbers = [int(x) for x in re.findall(r"\d+", text)]
        signs = re.findall(r"\D", text)
        year, month, day = numbers if year_first else reversed(numbers)
        swapped = not year_first and month > 12  # month before day
        if swapped:
            month, day = day, month
        try:
            at = datetime.date(year, month, day).toordinal() - _FIRST_DAY
        except ValueError:
            return None
        if signs[0] != signs[1] or not 0 <= at < _DAYS:
            return None
        while True:
            at = feistel(at, 271, 270, self.key, "date")
            if at < _DAYS:
                new = datetime.date.fromordinal(at + _FIRST_DAY)
                # A month-first date has to stay readable as one only.
                if not swapped or new.day > 12:
                    break
        parts = [new.year, new.month, new.day] if year_first else [new.month, new.day, new.year] if swapped else [new.day, new.month, new.year]
        padded = len(text) == 10
        return signs[0].join(f"{p:02d}" if padded else str(p) for p in parts)

    def _number(self, kind: str, text: str) -> str | None:
        """The pseudonym of a value; none if it fails its kind's check."""
        if kind in ("year_first", "year_last"):
            return self._date(text, kind == "year_first")
        if kind == "address":
            parts = text.split(".")
            if any(int(p) > 255 for p in parts):
                return None
            value = int.from_bytes(bytes(map(int, parts)))
            return ".".join(map(str, feistel(value, 1 << 16, 1 << 16, self.key, "address").to_bytes(4)))
        value = re.sub(r"[^A-Z0-9]", "", text)
        lead = ""
        if kind == "phone":
            kept = re.match(r"\+\d{1,3}(?=\D)|1(?=\D)", text)  # the country stays
            lead = re.sub(r"\D", "", kept[0]) if kept else ""
            value = value[len(lead):]
        elif kind == "account":
            lead, value = "", value[2:] + value[:2]
        if kind == "account":
            country = value[-2:]
            valid = lambda v: _account(country + v)
            value = value[:-2]
            lead = country
        else:
            valid = {"card": _card, "phone": _phone, "social": _social}[kind]
            if kind == "phone" and re.match(r"[+(]", text) and len(value) == 10:
                valid = str.isdigit  # written as nothing but a phone number is, whatever its area
        if not value or not valid(value):
            return None
        signs = iter(lead + self._permuted(kind + lead, value, valid))
        return "".join(next(signs) if c.isalnum() else c for c in text)

    def _numbers(self, text: str) -> str:
        out, done, at = [], 0, 0
        while match := _NUMBER.search(text, at):
            at = match.start() + 1  # if nothing valid begins here, a value may still begin inside
            for kind, value in _readings(match):
                if (new := self._number(kind, value)) is not None:
                    out += text[done:match.start()], new
                    done = at = match.start() + len(value)
                    self.count += 1
                    break
        return "".join(out) + text[done:]

    def _email(self, match: re.Match) -> str:
        self.count += 1
        return f"{self._permuted('email', match[1].lower(), lambda v: True)}@{match[2]}"

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        self.count = 0
        if "@" in text:
            text = _EMAIL.sub(self._email, text)
        return self._numbers(text), self.count


def pseudonymize(docs: DataFrame, key: bytes | None = None, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with personal values in the text replaced, and their number as n_replaced.

    Replaced are payment card, bank account, social security and phone numbers,
    IPv4 addresses and dates from 1900 to 2099 that pass their checks, and the
    names in e-mail addresses. Everything else, invalid numbers included, stays as it is.
    Without a ``key`` (up to 64 bytes) a new one is drawn: pseudonyms are then
    the same within this result only, and nobody can undo them later.

    Null and empty texts stay as they are with n_replaced 0. A column named
    n_replaced is replaced; all others, or those in ``carry``, pass through.
    """
    key = key or secrets.token_bytes(32)

    @F.pandas_udf("text string, n_replaced long")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pseudonyms = Pseudonyms(key)
        for texts in batches:
            yield pd.DataFrame([(None, 0) if t is None else pseudonyms.replace(t) for t in texts], columns=["text", "n_replaced"])

    kept = [c for c in (carry or docs.columns) if c != "n_replaced"]
    replaced = docs.select(*kept, replace(F.col(text_col).cast("string")).alias("_replaced"))
    return replaced.select(*[F.col("_replaced.text").alias(c) if c == text_col else F.col(c) for c in kept], "_replaced.n_replaced")
