"""Personal data replaced by pseudonyms of the same form.

Numbers that pass their own checks (card numbers, phone numbers, network
addresses, account numbers), dates of the calendar and e-mail addresses are
permuted among all values of their form by a keyed Feistel network. Equal
values get equal pseudonyms in every document, and a pseudonym passes the same
checks as the value. Without the key nobody can go back.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str, rounds: int = 8) -> int:
    """Another number below ``size``; different numbers never meet in one.

    A Feistel network permutes the numbers of the next even count of bits, and
    is applied again until it lands below ``size``.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & ((1 << half) - 1)
        for turn in range(rounds):
            seed = f"{kind}:{size}:{turn}:".encode() + right.to_bytes(width, "big")
            mixed = int.from_bytes(hashlib.blake2b(seed, key=key, digest_size=min(64, width + 8)).digest(), "big")
            left, right = right, left ^ (mixed & ((1 << half) - 1))
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str) -> str:
    """Digits become digits and letters letters of the same case; other characters stay."""
    alphabets = [next((a for a in ALPHABETS if c in a), c) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets):
        value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value = permute(value, size, key, kind)
    done = []
    for alphabet in reversed(alphabets):
        value, place = divmod(value, len(alphabet))
        done.append(alphabet[place])
    return "".join(reversed(done))


def _refill(form: str, characters: str) -> str:
    """``form`` with its letters and digits replaced in order."""
    left = iter(characters)
    return re.sub(r"[A-Za-z0-9]", lambda _: next(left), form)


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` plus itself a valid card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(int(d) for d in digits[-2::-2])) % 10)


def _cards(pattern: re.Pattern, text: str) -> Iterator[re.Match]:
    """Card numbers among groups of digits, which may also hold a security code or a date.

    Every reading of 13 to 19 digits between separators is tried, the usual 16
    first and then the longest, until the check digit fits.
    """
    for run in re.finditer(r"(?<![\w.+-])\d(?:[ -]?\d){12,}", text):
        groups = [(run.start() + g.start(), run.start() + g.end()) for g in re.finditer(r"\d+", run[0])]
        done = 0
        for i, (start, _) in enumerate(groups):
            if start < done:
                continue
            readings = [pattern.match(text, start, end) for _, end in groups[i : i + 19] if not text[end : end + 1].isalnum()]
            fitting = []
            for found in filter(None, readings):
                digits = re.sub(r"\D", "", found[0])
                if luhn_digit(digits[:-1]) == digits[-1]:
                    fitting.append((len(digits) == 16, len(digits), found))
            if fitting:
                found = max(fitting, key=lambda f: f[:2])[2]
                done = found.end()
                yield found


def _card(found: re.Match, key: bytes) -> str:
    digits = re.sub(r"\D", "", found[0])
    body = permute_text(digits[:-1], key, "card")
    return _refill(found[0], body + luhn_digit(body))


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _iban(found: re.Match, key: bytes) -> str:
    plain = found[0].replace(" ", "")
    if _iban_check(plain[:2], plain[4:]) != plain[2:4]:
        return found[0]
    account = permute_text(plain[4:], key, "iban")
    return _refill(found[0], plain[:2] + _iban_check(plain[:2], account) + account)


def _address(found: re.Match, key: bytes) -> str:
    parts = [int(x) for x in found[0].split(".")]
    if max(parts) > 255:
        return found[0]
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(found: re.Match, key: bytes) -> str:
    year, month, day = (int(found[1]), int(found[3]), int(found[4])) if found[1] else (int(found[8]), int(found[7]), int(found[5]))
    if not found[1] and month > 12:
        month, day = day, month
    try:
        place = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return found[0]
    if not 0 <= place <= LAST_DAY - FIRST_DAY:
        return found[0]
    new = date.fromordinal(FIRST_DAY + permute(place, LAST_DAY - FIRST_DAY + 1, key, "date"))
    if found[1]:
        return f"{new.year}{found[2]}{new.month:02d}{found[2]}{new.day:02d}"
    first, second = (new.month, new.day) if int(found[7]) > 12 else (new.day, new.month)
    return f"{first:02d}{found[6]}{second:02d}{found[6]}{new.year}"


def _phone(found: re.Match, key: bytes) -> str:
    digits = re.sub(r"\D", "", found[0])
    if not 7 <= len(digits) <= 15:
        return found[0]
    country = len(found["country"] or "")
    return found[0][:country] + _refill(found[0][country:], permute_text(re.sub(r"\D", "", found[0][country:]), key, "phone"))


def _email(found: re.Match, key: bytes) -> str:
    return permute_text(found[1], key, "email") + "@" + found[2]


#: Phone numbers: country codes, an area code with two or three groups, and any grouping after a country code.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
NATIONAL = r"(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{2,4}(?:[ .-]\d{2,4})?"
INTERNATIONAL = r"(?:[ .()-]{0,2}\d){7,14}"

KINDS: dict[str, tuple[re.Pattern, Callable[[re.Match, bytes], str]]] = {
    "email": (re.compile(r"(?<![\w.+-])([A-Za-z0-9][\w.+-]*)@((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"), _email),
    "iban": (re.compile(r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), _iban),
    "card": (re.compile(r"\d(?:[ -]?\d){12,18}\Z"), _card),
    "address": (re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"), _address),
    "date": (re.compile(r"(?<![\w.-])(?:(\d{4})([-/.])(\d\d?)\2(\d\d?)|(\d\d?)([-/.])(\d\d?)\6(\d{4}))(?![\w-])"), _date),
    "phone": (re.compile(rf"(?<![\w.])(?P<country>\+{COUNTRY})?(?:(?(country)[ .-]?){NATIONAL}|(?(country){INTERNATIONAL}|(?!)))(?![\w-])"), _phone),
}


def pseudonymise_text(text: str | None, key: bytes) -> tuple[str | None, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced.

    A value is replaced once: what one kind has written is out of reach for
    the kinds after it.
    """
    counts = dict.fromkeys(KINDS, 0)
    if not text or not re.search(r"[0-9@]", text):
        return text, counts
    pieces = [text]
    for kind, (pattern, replace) in KINDS.items():
        # Every second piece is a pseudonym.
        cut = []
        for i, piece in enumerate(pieces):
            if i % 2:
                cut.append(piece)
                continue
            at = 0
            values = _cards(pattern, piece) if kind == "card" else pattern.finditer(piece)
            for found in values if kind != "email" or "@" in piece else ():
                new = replace(found, key)
                if new != found[0]:
                    cut += [piece[at : found.start()], new]
                    at = found.end()
                    counts[kind] += 1
            cut.append(piece[at:])
        pieces = cut
    return "".join(pieces), counts


def pseudonymise(documents: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``documents`` with pseudonyms in ``text`` and a column ``replaced`` that counts them by kind.

    Values that fail their checks stay, as do NULL and empty texts. ``key``
    has 1 to 64 bytes and must be kept secret.
    """
    if not 1 <= len(key) <= 64:
        raise ValueError("the key has 1 to 64 bytes")
    fields = ", ".join(f"{kind}: int" for kind in KINDS)

    @F.pandas_udf(f"text string, replaced struct<{fields}>")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([pseudonymise_text(t, key) for t in texts], columns=["text", "replaced"])

    others = [c for c in documents.columns if c not in (text, "replaced")]
    done = documents.select(*others, F.explode(F.array(replace(F.col(text)))).alias("done"))
    return done.select(*[F.col("done.text").alias(text) if c == text else c for c in documents.columns if c != "replaced"], "done.replaced")
