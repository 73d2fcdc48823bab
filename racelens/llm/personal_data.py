"""Personal data in texts: e-mail and IP addresses, card and phone numbers, also where they are disguised.

Known forms are found in the text as it stands.  Then a chain of transducers undoes disguises
(look-alike characters, spelled digits, ``at`` and ``dot`` written out), the same forms are sought in
the result, and finds are mapped back to the characters of the source that they came from.
Each step only keeps the places it changed, so a text without disguises is not copied.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm.common import packed, read

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
PART_ROWS = 1000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always starts at the first digit of a number: where that fails, its later digits fail too.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A find; ``end`` is exclusive, both count code points, and ``kind`` is a place in ``KINDS``."""

    start: int
    kind: int
    end: int


def _emails(text: str) -> Iterator[Span]:
    # From each "@" to both sides, so that long runs of letters without one cost nothing.
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield Span(start, EMAIL, found.end())
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(d) for d in _NOT_DIGIT.sub("", found)] if len(found) < 40 else []
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(_DOUBLED[d] for d in digits[-2::-2])) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= len(_NOT_DIGIT.sub("", found)) <= 15


def known_spans(text: str) -> list[Span]:
    """Finds of all kinds in a text as it stands, in order.  The time is linear in the length of the text."""
    found = list(_emails(text))
    for kind, pattern, holds in ((IP, _IP, _is_ip), (CARD, _CARD, _is_card), (PHONE, _PHONE, _is_phone)):
        found += [Span(m.start(), kind, m.end()) for m in pattern.finditer(text) if holds(m.group())]
    return sorted(found)


class _LookAlikes(dict):
    """Table for ``str.translate``: each character that stands for one ASCII character, and that character."""

    # Cyrillic and Greek letters, dashes and dots that look like ASCII ones.
    _SHAPES = (
        ("АВЕКМНОРСТХаеорсухіјѕԁһ", "ABEKMHOPCTXaeopcyxijsdh"),
        ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEZHIKMNOPTYXo"),
        ("‐‑‒–—−", "------"),
        ("。․", ".."),
    )

    def __init__(self) -> None:
        super().__init__({ord(a): b for shapes, letters in self._SHAPES for a, b in zip(shapes, letters, strict=True)})

    def __missing__(self, code: int) -> int | str:
        # Full-width, mathematical and circled forms are variants of one plain character in Unicode's own tables.
        plain = unicodedata.normalize("NFKC", chr(code)) if code > 0x24F else ""
        self[code] = plain if len(plain) == 1 and " " < plain <= "~" else code
        return self[code]


_look_alikes = _LookAlikes()
_FOREIGN = re.compile("[^\x00-\u024f]")
# Soft hyphen, zero-width space, joiners, word joiner, byte-order mark.
_INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]+")

# Digits as words in English, French, German and Spanish.
DIGIT_WORDS = {word: str(digit) for digit, words in enumerate((
    "zero oh zéro null cero", "one un eins uno", "two deux zwei dos", "three trois drei tres", "four quatre vier cuatro",
    "five cinq fünf cinco", "six sechs seis", "seven sept sieben siete", "eight huit acht ocho", "nine neuf neun nueve",
)) for word in words.split()}
_DIGIT_WORD = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
# Fewer than three in a row are ordinary counting words.
_SPELLED = re.compile(rf"(?i)(?:\bplus[ -])?\b{_DIGIT_WORD}(?:[ -]{_DIGIT_WORD}){{2,}}\b|\bplus[ -](?=[0-9])")

# A bracketed sign is always a disguise; a bare "at" only before a name that goes on with a disguised dot.
_DOT = r"(?: ?[\[({] ?(?:dot|punkt|point|punto|\.) ?[\])}] ?| (?:dot|punkt|point|punto) )"
_ENDINGS = "com|org|net|edu|gov|info|io|co|eu|uk|us|de|at|ch|fr|es|it|nl|ca|au|jp|in|br|cn|ru"
_AT = re.compile(rf"(?i)(?<=[a-z0-9]) ?(?:[\[({{] ?(?:at|@|arobase|arroba) ?[\])}}]|&#64;) ?(?=[a-z0-9])"
                 rf"|(?<=[a-z0-9]) (?:at|arobase|arroba) (?=[a-z0-9-]{{1,63}}(?:{_DOT}[a-z0-9-]{{1,63}}){{0,4}}{_DOT}(?:{_ENDINGS})\b)")
_DOTS = re.compile(rf"(?i)(?<=[a-z0-9]){_DOT}(?=[a-z0-9])")


# What every disguised text holds, for Arrow's search over a whole batch, which is far faster than the steps themselves.
DISGUISE = (rf"(?i){_DIGIT_WORD}[ -]{_DIGIT_WORD}[ -]{_DIGIT_WORD}|plus[ -][0-9]"
            r"|[\[({] ?(?:at|@|arobase|arroba|dot|punkt|point|punto|\.)| dot | arobase | arroba |&#64;"
            r"|[^\x00-\x{24F}]|\x{AD}")


class View:
    """A text after one rewriting step, which can tell where its characters came from."""

    def __init__(self, text: str, source: View | None = None):
        self.text, self._source = text, source
        # Each change: where it starts and ends here, and where it started and ended in the step before.
        self._changes: list[tuple[int, int, int, int]] = []

    def rewrite(self, pattern: re.Pattern, new: Callable[[str], str]) -> View:
        """The text with every match replaced, or this very view if nothing matches."""
        parts, changes, done, length = [], [], 0, 0
        for match in pattern.finditer(self.text):
            replaced = new(match.group())
            if replaced != match.group():
                parts += [self.text[done:match.start()], replaced]
                start = length + match.start() - done
                length, done = start + len(replaced), match.end()
                changes.append((start, length, match.start(), done))
        if not changes:
            return self
        view = View("".join([*parts, self.text[done:]]), self)
        view._changes = changes
        return view

    def translate(self, table: dict) -> View:
        """The text with single characters swapped, or this very view if none is in the table."""
        text = self.text.translate(table)
        return self if text == self.text else View(text, self)

    def _back(self, at: int, end: bool) -> int:
        """Place in the source of the character at ``at``, or of the end of it; a changed piece counts whole."""
        if self._source is None:
            return at + end
        index = bisect_right(self._changes, at, key=lambda change: change[0]) - 1
        if index < 0:
            return self._source._back(at, end)
        _, length, first, last = self._changes[index]
        if at >= length:
            return self._source._back(last + at - length, end)
        return self._source._back(last - 1 if end else first, end)

    def to_source(self, span: Span) -> Span:
        """The same find in places of the source text."""
        return Span(self._back(span.start, False), span.kind, self._back(span.end - 1, True))


def _digits(words: str) -> str:
    """``plus four one`` as ``+41``.  Ten to thirteen digits are taken as a phone number without a plus, too."""
    found = "".join("+" if word == "plus" else DIGIT_WORDS.get(word, "") for word in re.split("[ -]", words.lower()))
    return "+" + found if found.isdecimal() and 10 <= len(found) <= 13 else found


def undisguised(text: str) -> View:
    """The text with look-alikes, spelled digits and written-out signs replaced by what they stand for."""
    view = View(text)
    if not text.isascii():
        view = view.rewrite(_INVISIBLE, lambda _: "")
        view = view.translate(_look_alikes) if _FOREIGN.search(view.text) else view
    return view.rewrite(_SPELLED, _digits).rewrite(_AT, lambda _: "@").rewrite(_DOTS, lambda _: ".")


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Finds that only show without disguises, in order; one that a ``known`` find covers whole is left out."""
    view = undisguised(text)
    found = {view.to_source(span) for span in known_spans(view.text)} if view.text != text else set()
    return sorted(span for span in found if not any(k.start <= span.start and span.end <= k.end for k in known))


def find_in_texts(texts: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
    """Known and disguised finds of each text of a string array, null as empty."""
    for text, disguised in zip(texts, pc.match_substring_regex(texts, DISGUISE)):
        known = known_spans(text.as_py() or "")
        yield known, disguised_spans(text.as_py(), known) if disguised.as_py() else []


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
_FOUND = "struct<known: array<struct<start: int, kind: int, end: int>>, disguised: array<struct<start: int, kind: int, end: int>>>"


def personal_data(text: Column) -> Column:
    """Struct of the spans ``known`` and ``disguised`` of a text, each ordered by start and kind; null counts as empty."""
    @F.arrow_udf(_FOUND)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for found in batched(find_in_texts(batch), PART_ROWS):
                sides = [pa.array([[span._asdict() for span in side] for side in column], _SPANS)
                         for column in zip(*found)]
                yield pa.StructArray.from_arrays(sides, ["known", "disguised"])

    return spans(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, known, disguised)`` for every row of ``docs(doc_id, text)``, repeated rows included.

    Both hold spans (start, kind, end).  A null or empty text has none, a null doc_id stays null, other columns are
    ignored, and an empty table gives no rows.  Texts are searched whole, in time linear in their length; a task
    holds one batch of texts.
    """
    return docs.select("doc_id", personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every find in ``text`` replaced by its kind, such as ``[email]``; all else stays as it is.

    Of overlapping finds the first one's kind is written, and the whole stretch goes.
    """
    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in batched(zip(batch, find_in_texts(batch)), PART_ROWS):
                yield pa.array([mask(text.as_py(), known + disguised) for text, (known, disguised) in rows], pa.string())

    text = packed(docs).withColumn("masked", masked(F.col("doc.text")))
    return text.select(*(F.col("masked").alias(name) if name.lower() == "text" else F.col("doc")[name].alias(name)
                         for name in docs.columns))


def mask(text: str | None, found: list[Span]) -> str | None:
    """One text with its finds replaced by their kinds; null stays null."""
    if not found:
        return text
    parts, done = [], 0
    for span in sorted(found):
        if span.start >= done:
            parts += [text[done:span.start], f"[{KINDS[span.kind]}]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def _written(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the known forms and all spans as text."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    counts = [F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{name}")
              for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat("known", "disguised"))).alias("spans"))
