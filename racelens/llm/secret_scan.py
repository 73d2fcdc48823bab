"""Secrets in texts: known forms, and strings that look random by statistical tests.

Known forms are found by pattern.  Any other long string of letters and digits is
taken as an encoding (hex, base 32, 36 or 64) and compared with what ordinary names
and codes in that alphabet look like:

* uniformity: the chi-squared sum over the alphabet, which ordinary strings exceed
  because they repeat characters;
* runs: changes between digits, small and capital letters, which ordinary
  strings have few of;
* serial correlation of neighbouring characters, which random strings lack
  and counted-up ones such as ``abcdef0123456789`` have.

The first two give one p-value per string.  Which p-values count as a find is decided per
length class over the whole table by the Benjamini-Hochberg rule, so that short
strings, on which the tests are weak, need stronger evidence when finds are rare.
Everything runs as Spark column expressions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelens.llm.common import let, read, stored


class Form(NamedTuple):
    """A known form; ``group`` of each match must have ``least`` characters, else the match is dropped."""

    kind: str
    pattern: str
    group: int
    least: int


FORMS = (
    Form("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Form("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM = "random"
KINDS = (*(form.kind for form in FORMS), RANDOM)


class Encoding(NamedTuple):
    """An alphabet, the strings taken as written in it, and how often two characters of an ordinary one are equal."""

    pattern: str
    alphabet: str
    ordinary_repeat: float


_DIGITS, _SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    Encoding(r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.125),
    Encoding(r"^[A-Z2-7]+$", _SMALL + "234567", 0.08),
    Encoding(r"^([0-9a-z]+|[0-9A-Z]+)$", _DIGITS + _SMALL, 0.07),
    Encoding(r"^.*$", _DIGITS + _SMALL + _SMALL.upper() + "+/-_=", 0.055),
)
# A whole string of at least 20 characters that holds a digit.  "=" is padding at its end; one before it ends a name.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}"
LENGTH_CLASSES = (20, 24, 32, 48, 64, 128)
FALSE_SHARE = 0.01
ORDINARY_CHANGE = 0.25
MAX_CORRELATION_Z = 3.5
_P_STEPS = 10


def _places(text: Column, pattern: str) -> Column:
    """Matches of a pattern as structs of start, end (code points, exclusive) and found text.

    The gaps between matches come from splitting at them, so running lengths give the places.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    nothing = F.struct(F.lit(0).alias("at"),
                       F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    matched = F.filter(pairs, lambda pair: pair["found"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(matched, nothing, add)["spans"]).otherwise(nothing["spans"])


def known_spans(text: Column) -> Column:
    """Spans of the known forms as an array of structs (start, rank of the kind, end), in this order."""
    def of(rank: int, form: Form) -> Column:
        long_enough = F.filter(_places(text, form.pattern), lambda s: F.length(
            F.regexp_extract(s["found"], form.pattern, form.group)) >= form.least)
        return F.transform(long_enough, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("kind"), s["end"].alias("end")))

    return F.array_sort(F.concat(*(of(rank, form) for rank, form in enumerate(FORMS))))


def _upper_tail(z: Column) -> Column:
    """Share of a normal distribution above ``z`` (polynomial approximation, error under 1e-7)."""
    x = F.least(F.abs(z), F.lit(37.0))
    t = 1 / (1 + 0.2316419 * x)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-x * x / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _p_value(value: Column, encoding: Encoding) -> Column:
    """How likely an ordinary string of this encoding looks at least as random; 1 if its characters are correlated."""
    one_case = encoding.alphabet.upper() != encoding.alphabet and "A" not in encoding.alphabet
    value = F.lower(value) if one_case else value
    n = F.length(value).cast("double")
    letters = F.array(*map(F.lit, encoding.alphabet))
    squares = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(value, c)), F.lit(2)))
    size = len(encoding.alphabet)
    chi_squared = size / n * squares - n
    expected = size * (1 + (n - 1) * encoding.ordinary_repeat) - n
    spread = size / n * F.sqrt(4 * n * (n - 1) * encoding.ordinary_repeat)
    uniform_z = (expected - chi_squared) / spread
    runs = F.regexp_count(value, F.lit(r"[0-9]+|[a-z]+|[^0-9a-z]+"))
    runs_z = (runs - 1 - (n - 1) * ORDINARY_CHANGE) / F.sqrt((n - 1) * ORDINARY_CHANGE * (1 - ORDINARY_CHANGE))

    def correlated(codes: Column) -> Column:
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        mean = total(codes) / n
        return let(F.transform(codes, lambda c: c - mean), lambda off: F.abs(
            total(F.transform(off, lambda c, i: c * F.coalesce(F.get(off, i + 1), F.lit(0.0))))
            / F.greatest(total(F.transform(off, lambda c: c * c)), F.lit(1e-9))) * F.sqrt(n) > MAX_CORRELATION_Z)

    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""),
                        lambda c: F.instr(F.lit(encoding.alphabet), c).cast("double"))
    return F.when(let(codes, correlated), 1.0).otherwise(_upper_tail((uniform_z + runs_z) / math.sqrt(2)))


def _tested(text: Column) -> Column:
    """Candidate strings of a text as structs (start, end, class, level); a level is -10 log10 p, cut to whole steps."""
    def test(span: Column) -> Column:
        p = F.lit(1.0)
        for encoding in reversed(ENCODINGS):
            p = F.when(span["found"].rlike(encoding.pattern), _p_value(span["found"], encoding)).otherwise(p)
        length = span["end"] - span["start"]
        level = F.floor(-_P_STEPS * F.log10(F.greatest(p, F.lit(1e-300)))).cast("int")
        classes = sum(((length >= least).cast("int") for least in LENGTH_CLASSES[1:]), F.lit(0))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), classes.alias("class"), level.alias("level"))

    return F.transform(_places(text, CANDIDATE), test)


def _least_levels(tested: DataFrame, false_share: float) -> dict[int, int]:
    """Per length class the lowest level that counts as a find.

    Benjamini-Hochberg over all candidates of a class, from a histogram of levels
    that has a bounded number of rows however large the table is.
    """
    levels = tested.select(F.explode("tested").alias("t")).groupBy("t.class", "t.level").count()
    above = Window.partitionBy("class").orderBy(F.desc("level"))
    whole = Window.partitionBy("class")
    ranked = levels.select("class", "level", F.sum("count").over(above).alias("found"), F.sum("count").over(whole).alias("all"))
    fits = F.pow(F.lit(10.0), -F.col("level") / _P_STEPS) * F.col("all") <= false_share * F.col("found")
    return {row["class"]: row["level"] for row in ranked.where(fits).groupBy("class").agg(F.min("level").alias("level")).collect()}


def _written(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``(doc_id, known, random)`` for every row of ``docs(doc_id, text)``: arrays of (start, kind, end).

    ``known`` holds the known forms, ``random`` further strings that pass the tests and
    overlap none of them; ``kind`` is a place in ``KINDS``.  A null text counts as empty; an empty table
    gives no rows, and repeated rows are searched alike.  A string without any digit is not tested for randomness.  At most ``false_share`` of the random finds are expected to be ordinary strings.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tested = stored(docs.select("doc_id", known_spans(text).alias("known"), _tested(text).alias("tested")), "secrets")
    least = _least_levels(tested, false_share)
    is_find = lambda t: F.coalesce(*(F.when(t["class"] == c, t["level"] >= level) for c, level in least.items()), F.lit(False))
    free = lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (k["end"] > t["start"]))
    finds = F.transform(F.filter("tested", lambda t: is_find(t) & free(t)), lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(FORMS)).alias("kind"), t["end"].alias("end")))
    return tested.select("doc_id", "known", finds.alias("random"))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per known form and all spans as text."""
    found = scan_secrets(read(spark, data_dir, "documents"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rank))).cast("bigint").alias(f"n_{form.kind}")
              for rank, form in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat("known", "random"))).alias("spans"))
