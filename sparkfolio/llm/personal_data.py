"""Finds e-mail addresses, IP addresses, card and phone numbers, disguised ones too.

Plain identifiers are found in the text as it stands. Then two transducers rewrite
the text: one maps look-alike characters to ASCII, the other turns spelled digits
and "at" and "dot" disguises into the characters they stand for. Each rewritten
piece remembers its source span, so what is found in the rewritten text is reported
at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<kind:string,start:int,end:int,disguised:boolean>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# Starts only where a run of digits does and never gives digits back, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic, Greek and Latin letters that look like ASCII ones.
_LOOK_ALIKE = dict(zip(
    "АВЕКМНОРСТХЅІЈаеорсухіјѕһԁԛԝӏΑΒΕΖΗΙΚΜΝΟΡΤΥΧοɡɑıℓ",
    "ABEKMHOPCTXSIJaeopcyxijshdqwlABEZHIKMNOPTYXogail",
))
_DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine oh".split(), "01234567890"))
_REPEATS = {"double": 2, "triple": 3}


@cache
def _ascii_of() -> dict[int, str]:
    """Characters that stand for a single ASCII one.

    Look-alike letters, compatibility forms (full width, mathematical), and the decimal
    digits of all scripts.
    """
    forms = {ord(a): b for a, b in _LOOK_ALIKE.items()}
    for start, stop in ((0x2460, 0x2474), (0xFF01, 0xFF5F), (0x1D400, 0x1D800), (0xFE50, 0xFE70)):
        for point in range(start, stop):
            plain = unicodedata.normalize("NFKC", chr(point))
            if len(plain) == 1 and plain.isascii():
                forms[point] = plain
    digits = {point: unicodedata.decimal(chr(point), None) for point in range(0x80, 0x20000)}
    return forms | {point: str(digit) for point, digit in digits.items() if digit is not None}


@cache
def _look_alikes() -> re.Pattern:
    """Finds every look-alike of the basic plane; those beyond it are few, and ``_BEYOND`` finds all characters there."""
    return re.compile(f"[{''.join(re.escape(chr(point)) for point in _ascii_of() if point < 0x10000)}]")


_BEYOND = re.compile("[\U00010000-\U0001ffff]")
#: Other blanks and dashes than the ASCII ones, between the parts of a number.
_NUMBER_GAP = re.compile("(?<=[0-9()])(?:([\u00a0\u2000-\u200a\u202f])|[\u2010-\u2015\u2212])(?=[0-9()])")

_SPELLED_DIGIT = "|".join(_DIGIT_WORDS)
_SPELLED = rf"(?:(?:{'|'.join(_REPEATS)})[\s-])?(?:{_SPELLED_DIGIT})"
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
#: Invisible characters; runs of spelled digits; "at" and "dot" in brackets;
#: a bare " at " or " dot " only where a bare " dot " follows within the same address.
_DISGUISE = re.compile(
    rf"(?P<nothing>[\u200b-\u200d\u2060\ufeff\xad])"
    rf"|\b(?P<digits>{_SPELLED}(?:[\s-]{_SPELLED})*)\b"
    rf"|(?P<at>{_OPEN}(?:at|@){_CLOSE}|(?<=\w) at (?=[a-z0-9-]+(?: dot [a-z0-9-]+)+))"
    rf"|(?P<dot>{_OPEN}(?:dot|\.){_CLOSE}|(?<=\w) dot (?=[a-z0-9]))",
    re.IGNORECASE,
)
_BRACKETED = re.compile(r"[\[({<]\s{0,3}(?:at|@|dot|\.)\s{0,3}[\])}>]")
#: A spelled digit next to another digit, as in every identifier that holds one.
_SPELLED_NEAR_DIGIT = re.compile(
    rf"(?:[0-9]|{_SPELLED_DIGIT})[\s().-]+{_SPELLED}\b|\b(?:{_SPELLED_DIGIT})[\s().-]+[0-9]"
)
_INVISIBLE = re.compile("[\u200b-\u200d\u2060\ufeff\xad]")


def _maybe_disguised(text: str) -> bool:
    """A quick test that is true for every text in which ``_DISGUISE`` can matter."""
    lower = text.lower()
    return (
        " dot " in lower
        or _BRACKETED.search(lower) is not None
        or _SPELLED_NEAR_DIGIT.search(lower) is not None
        or not text.isascii() and _INVISIBLE.search(text) is not None
    )


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, "@" and a domain with a dot, found from the "@" outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (match := _LOCAL_END.search(text, max(done, start - 64), start)):
            start = match.start()
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", at + 1)


def plain_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every identifier; of each kind the leftmost ones that don't overlap."""
    found = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def _without_email_words(text: str, plain: list[tuple[int, int, int]]) -> str:
    """``text`` with other letters in plain e-mail addresses, so that "a@b.one two" has no run of digits."""
    pieces, done = [], 0
    for kind, start, end in plain:
        if kind == 0:
            pieces += [text[done:start], re.sub("[A-Za-z]", "x", text[start:end])]
            done = end
    return "".join([*pieces, text[done:]])


def _spelled_digits(words: str, at: int) -> list[tuple[str, int, int]]:
    """The digits that ``words`` spell, each with its source span; "double five" gives two with the same span."""
    found, start, times = [], None, 1
    for word in re.finditer(r"[^\s-]+", words):
        start = word.start() if start is None else start
        if word[0].lower() in _REPEATS:
            times = _REPEATS[word[0].lower()]
        else:
            found += [(_DIGIT_WORDS[word[0].lower()], at + start, at + word.end())] * times
            start, times = None, 1
    return found


def disguised_identifiers(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only the rewritten text shows, at their source spans."""
    same_length = text
    if not text.isascii():
        if _look_alikes().search(text) or _BEYOND.search(text):
            same_length = text.translate(_ascii_of())
        same_length = _NUMBER_GAP.sub(lambda gap: " " if gap[1] else "-", same_length)
    alike = same_length != text
    maybe = _maybe_disguised(same_length)
    if not alike and not maybe:
        return []
    pieces, size, done = [], 0, 0
    # From each target position on, source positions run along; a rewritten character has its own span.
    targets, starts, ends = [0], [0], [None]
    for m in _DISGUISE.finditer(_without_email_words(same_length, plain)) if maybe else ():
        if m["digits"]:
            new = _spelled_digits(m[0], m.start())
        else:
            new = [("@" if m["at"] else ".", *m.span())] if not m["nothing"] else []
        pieces += [same_length[done : m.start()], *(character for character, _, _ in new)]
        size += m.start() - done
        for _, start, end in new:
            targets.append(size)
            starts.append(start)
            ends.append(end)
            size += 1
        done = m.end()
        targets.append(size)
        starts.append(done)
        ends.append(None)
    rewritten = "".join([*pieces, same_length[done:]])

    def source(position: int) -> tuple[int, int]:
        last = bisect_right(targets, position) - 1
        start = starts[last] + position - targets[last]
        return start, ends[last] or start + 1

    known = sorted(plain)

    def inside_plain(kind: int, first: int, last: int) -> bool:
        """Identifiers of a kind don't overlap, so only the last one that starts by ``first`` can hold the span."""
        before = bisect_right(known, (kind, first, len(text))) - 1
        return before >= 0 and known[before][0] == kind and last <= known[before][2]

    found = []
    for kind, start, end in plain_identifiers(rewritten):
        first, last = source(start)[0], source(end - 1)[1]
        if text[first:last] != rewritten[start:end] and not inside_plain(kind, first, last):
            found.append((kind, first, last))
    return found


def personal_spans(text: str = "text") -> Column:
    """All identifiers of a text as an array of (kind, start, end, disguised), in code points.

    Sorted by kind, as in ``KINDS``, then by start. A null text counts as an empty one.
    """

    @F.arrow_udf(f"array<{SPAN}>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
        for batch in batches:
            out = []
            for value in batch.to_pylist():
                plain = plain_identifiers(value or "")
                more = disguised_identifiers(value or "", plain)
                every = sorted([(*s, False) for s in plain] + [(*s, True) for s in more])
                out.append([{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in every])
            yield pa.array(out, pa.list_(kind))

    return spans(F.col(text).cast("string"))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind in angle brackets.

    Identifiers that overlap become one, named for the first. A null text stays null,
    and all other columns stay as they are.
    """

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if t is None else _masked(t) for t in batch.to_pylist()], pa.string())

    return docs.withColumn(text, masked(F.col(text).cast("string")))


def _masked(text: str) -> str:
    plain = plain_identifiers(text)
    pieces, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in plain + disguised_identifiers(text, plain)):
        if start >= done:
            pieces += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*pieces, text[done:]])
