"""Replace personal data by pseudonyms of the same format.

A validated value is read as a number within its format, and a keyed Feistel
network permutes the numbers of that format.  Equal values so get equal
pseudonyms in every document, different values different ones, and a card
number stays a valid card number, a date a date.  The key undoes it.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tonnage.llm.tables import texts_of
from tonnage.llm.words import text_slices

ROUNDS = 8
#: Candidates: mail addresses, then dates, IP addresses, phone and card numbers.
FOUND = re.compile(
    r"(?P<email>(?<![\w.+-])[\w+-][\w.+-]{0,63}@[\w-]+(?:\.[\w-]+)+)"
    r"|(?<![\w.])(?:(?P<date>\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?=[Tt]\d\d|[^\w/-]|$)"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?P<number>(?:\+|\()?\d(?:[ ()./-]{0,2}\d){8,18})(?!\w))"
)
#: Digits of a phone number that is known without its grouping: with a trunk or exit prefix, or ten digits with an area code.
NATIONAL = re.compile("0[1-9][0-9]{7,10}|00[1-9][0-9]{8,12}|1?[2-9][0-9]{9}")
#: First digits of the card networks, with the lengths of their numbers.
CARD = re.compile("4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})|(?:5[1-5]|2[2-7])[0-9]{14}|3[47][0-9]{13}|3[0689][0-9]{12}|35[0-9]{14}"
                  "|6(?:011|4[4-9][0-9]|5[0-9]{2})[0-9]{12}|62[0-9]{14,17}")
#: Groups of digits that are no phone number: years in a row, and thousands.
PLAIN_GROUPS = re.compile(r"(?:19|20)\d\d(?:[ /-]{1,2}(?:19|20)\d\d)+|[1-9]\d{0,2}([ .])\d{3}(?:\1\d{3})*")
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """Permute the numbers below ``size`` by a keyed Feistel network, walking on while a result lies beyond."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def shuffled(number: int, turn: int) -> int:
        seed = hashlib.blake2b(f"{kind} {size} {turn} {number}".encode(), key=key[:64], digest_size=8).digest()
        return int.from_bytes(seed, "big") & mask if half <= 64 else int.from_bytes(hashlib.shake_256(key + seed).digest(half // 8 + 1), "big") & mask

    while True:
        left, right = value >> half, value & mask
        if undo:
            for turn in reversed(range(ROUNDS)):
                left, right = right ^ shuffled(left, turn), left
        else:
            for turn in range(ROUNDS):
                left, right = right, left ^ shuffled(right, turn)
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def number_kind(text: str) -> str | None:
    """Whether a text of digits and marks is a valid ``phone`` or ``card`` number.

    A phone number is international, has a bracket, or begins and is grouped
    like a national one.  A card number has a check digit and a network.
    """
    digits = "".join(c for c in text if c.isdigit())
    groups = len(re.findall(r"\d+", text))
    if text[0] in "+(":
        return "phone" if len(digits) <= 15 and "/" not in text else None
    if PLAIN_GROUPS.fullmatch(text):
        return None
    national = NATIONAL.fullmatch(digits)
    # One point between two groups makes a decimal number, one slash an area code.
    if national and (re.fullmatch(r"\d+(?:[ -]{1,2}\d+)?|0\d{1,4} ?/ ?\d+", text) or groups in (3, 4, 5) and "/" not in text):
        return "phone"
    return "card" if CARD.fullmatch(digits) and digits[-1] == check_digit(digits[:-1]) and "/" not in text else None


def refill(pattern: str, digits: str) -> str:
    """Put digits in the places of a text's digits."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in pattern)


def pseudonym(kind: str, text: str, key: bytes, undo: bool = False) -> tuple[str, str] | None:
    """The kind of a value and its pseudonym, or None if it isn't valid."""
    if kind == "email":
        name, at, host = text.partition("@")
        sizes = [10 if c in "0123456789" else 26 if c.isascii() and c.isalpha() else 1 for c in name]
        number, size = 0, 1
        for c, n in zip(name, sizes):
            number, size = number * n + (int(c, 36) - 10 if n == 26 else int(c) if n == 10 else 0), size * n
        number = permute(number, size, key, f"email {host.lower()}", undo)
        out = []
        for c, n in zip(reversed(name), reversed(sizes)):
            number, digit = divmod(number, n)
            new = chr(97 + digit) if n == 26 else str(digit) if n == 10 else c
            out.append(new.upper() if c.isupper() else new)
        return kind, "".join(reversed(out)) + at + host
    digits = "".join(c for c in text if c.isdigit())
    if not digits.isascii():
        return None
    if kind == "date":
        parts = [int(x) for x in re.split("[-./]", text)]
        year_first = text[4] == "-"
        # Both orders of day and month are in use; a date that is valid as day and month is read so.
        for order in ([(0, 1, 2)] if year_first else [(2, 1, 0), (2, 0, 1)]):
            try:
                day = datetime.date(*(parts[i] for i in order)).toordinal()
            except ValueError:
                continue
            if FIRST_DAY <= day <= LAST_DAY:
                new = datetime.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, kind, undo))
                fields = dict(zip(order, (f"{new.year:04}", f"{new.month:02}", f"{new.day:02}")))
                mark = next(c for c in text if not c.isdigit())
                return kind, mark.join(fields[i] for i in range(3))
        return None
    if kind == "ip":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255 or ".".join(map(str, parts)) != text:
            return None
        number = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind, undo)
        return kind, ".".join(map(str, number.to_bytes(4, "big")))
    found, new = number_kind(text), digits
    if found is None:
        return None
    # The first digit names a card's network and stays, as does the country of an international number.
    kept = 1 if found == "card" else len(digits) - 10 if text[0] == "+" and len(digits) > 10 else 0
    free = len(digits) - kept - (found == "card")
    while True:
        new = digits[:kept] + str(permute(int(new[kept:kept + free]), 10 ** free, key, f"{found} {digits[:kept] if found == 'card' else ''}".strip(), undo)).zfill(free)
        new += check_digit(new) if found == "card" else ""
        # A pseudonym of the same kind is found again when it is undone.
        if number_kind(refill(text, new)) == found:
            return found, refill(text, new)


def pseudonymise(docs: DataFrame, key: bytes, undo: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace mail addresses, card and phone numbers, IP addresses and dates in every whole text.

    Returns one row per input row: ``doc_id``, ``text`` and ``replaced`` (kind
    to count).  Values that look alike but aren't valid stay.  A null text is
    empty; repeated rows get equal texts; other columns are ignored.  ``undo``
    with the same key restores the texts; mail addresses and dates come back
    in the case and the order of day and month that they can be read in.
    """
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lru_cache(50_000)(lambda kind, text: pseudonym(kind, text, key, undo))
        for batch in text_slices(batches):
            texts, counts = [], []
            for text in batch["text"].to_pylist():
                kinds: Counter[str] = Counter()

                def put(match: re.Match) -> str:
                    new = named(match.lastgroup, match[0])
                    if new is None:
                        return match[0]
                    kinds[new[0]] += 1
                    return new[1]

                texts.append(FOUND.sub(put, text))
                counts.append(list(kinds.items()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.map_(pa.string(), pa.int64()))],
                ["doc_id", "text", "replaced"])

    texts = texts_of(docs, id_column, text_column)
    return texts.mapInArrow(replace, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text string, replaced map<string,bigint>")
