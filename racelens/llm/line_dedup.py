"""Removes lines that repeat an earlier line, exactly or but for one word.

Lines are compared as sequences of words.  Two lines within one word (changed, added or left out)
agree once the right word is deleted on either side; so each line is filed under the hashes of
all its variants with one word deleted, and equal hashes meet in a join.

Emitting every variant of every line would multiply the corpus.  But one edit leaves
the first or the second half of a line as it was, so only lines that share a half with a
different line are expanded.  That filter loses no pair.  A line that very many others resemble is
linked to the earliest of them alone, never to each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm.common import let, packed, read, stored, words

MIN_WORDS = 5
MIN_CHARS = 10
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BATCH_WORDS = 1_000_000


def _row_hash(doc_id: str, text: str) -> Column:
    return F.xxhash64(doc_id, text)


def _lines(docs: DataFrame, min_words: int, min_chars: int) -> DataFrame:
    """``(at, words)``: every line of at least ``min_words`` words or ``min_chars`` characters with its place, earliest first."""
    split = docs.select("doc_id", _row_hash("doc_id", "text").alias("row_hash"), F.posexplode(F.split("text", "\n")))
    placed = split.select(F.struct("doc_id", "row_hash", F.col("pos").alias("line")).alias("at"),
                          words(F.col("col")).alias("words"))
    return placed.where((F.size("words") >= min_words) | (F.length(F.array_join("words", " ")) >= min_chars))


def _same(found: Column) -> list[Column]:
    """96 bits that stand for a sequence of words."""
    return [F.xxhash64(found).alias("h"), F.hash(found).alias("h2")]


def _halves(found: Column) -> Column:
    """Keys of both halves of a line, such that lines within one word share one.

    Lines of 2k and 2k+1 words are cut after k words from either end; lines of 2k words also after k-1, for the
    sake of those with 2k-1 words.
    """
    half = F.floor(F.size(found) / 2).cast("int")

    def keys(cut: Column) -> list[Column]:
        return [F.xxhash64(F.lit(0), cut, F.slice(found, 1, cut)), F.xxhash64(F.lit(1), cut, F.slice(found, -cut, cut))]

    both = F.array(*keys(half))
    return F.when(F.size(found) % 2 == 0, F.concat(both, F.array(*keys(half - 1)))).otherwise(both)


def _variants(lines: DataFrame) -> DataFrame:
    """``(key, gap, id)``: per line the hash of the words left when the one at ``gap`` is deleted, and at gap -1 of all words.

    The hash of a sequence is the sum of its words' hashes times powers of an odd number, so
    that sums of the words before and behind a gap give each variant without walking the line again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for id_, line in zip(batch.column("id").to_pylist(), batch.column("line").to_pylist()):
                hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in line.encode().split()], np.uint64)
                powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
                sums = np.cumsum(hashes * powers)
                behind = (sums[-1] - sums) * _INVERSE
                before = np.concatenate([np.zeros(1, np.uint64), sums[:-1]])
                found.append((np.concatenate([sums[-1:], before + behind]).view(np.int64),
                              np.arange(-1, len(hashes), dtype=np.int32), np.full(len(hashes) + 1, id_)))
                size += len(hashes)
                if size > _BATCH_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "gap", "id"])
                    found, size = [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "gap", "id"])

    return lines.select("id", "line").mapInArrow(run, "key bigint, gap int, id bigint")


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ by at most one changed, added or missing word."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    same = F.transform(F.sequence(F.lit(0), shorter - 1), lambda i: F.get(a, i) == F.get(b, i))
    ends = F.transform(F.sequence(F.lit(1), shorter), lambda i: F.element_at(a, -i) == F.element_at(b, -i))
    head = F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, shorter)
    tail = F.coalesce(F.nullif(F.array_position(ends, False), F.lit(0)) - 1, shorter)
    return (longer - shorter <= 1) & (head + tail >= longer - 1)


# The row that a line's place is in.  Among very many rows some differ under one hash, but hardly under one doc_id as well.
def _row() -> list[Column]:
    return [F.col("at.doc_id").alias("of_id"), F.col("at.row_hash").alias("of_hash")]


def _same_row(doc_id: str, row_hash: str) -> Column:
    return F.col(doc_id).eqNullSafe(F.col("of_id")) & (F.col(row_hash) == F.col("of_hash"))


def _exact_repeats(keys: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places of lines that are equal to an earlier one."""
    repeated = firsts.where("n > 1").select("h", "h2", F.col("first.at").alias("first_at"))
    return keys.join(repeated, ["h", "h2"]).where("at > first_at").select("at")


def _candidates(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``(id, at, line)``: the different lines that share a half with another; ``id`` ascends with ``at``."""
    halves = firsts.select("first.at", F.explode("first.halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    wanted = halves.join(shared, "half", "left_semi").groupBy(*_row()).agg(F.array_sort(F.collect_set("at.line")).alias("wanted"))
    texts = docs.select("doc_id", "text", _row_hash("doc_id", "text").alias("row_hash")).join(wanted, _same_row("doc_id", "row_hash"))
    lines = texts.select("doc_id", "row_hash", F.explode(let(F.split("text", "\n"), lambda all_lines: F.transform(
        "wanted", lambda i: F.struct(i.alias("line"), F.get(all_lines, i).alias("text")))))).select(
        F.struct("doc_id", "row_hash", F.col("col.line").alias("line")).alias("at"), F.col("col.text").alias("line"))
    return stored(stored(lines, "lines").dropDuplicates(["at"]).orderBy("at").select(
        F.monotonically_increasing_id().alias("id"), "at", "line"), "lines")


def _near_repeats(lines: DataFrame) -> DataFrame:
    """Places of lines within one word of an earlier one, among ``lines(id, at, line)``."""
    variants = _variants(lines)
    changed = variants.where("gap >= 0")
    earliest = changed.groupBy("key", "gap").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    pairs = changed.join(earliest, ["key", "gap"]).where("id > first").select("id", "first")
    whole = variants.where("gap < 0").select("key", F.col("id").alias("other"))
    grown = changed.join(whole, "key").select(
        F.greatest("id", "other").alias("id"), F.least("id", "other").alias("first"))
    found = pairs.unionAll(grown).distinct()
    texts = lines.select("id", "at", words(F.col("line")).alias("words"))
    earlier = texts.select(F.col("id").alias("first"), F.col("words").alias("first_words"))
    return found.join(texts, "id").join(earlier, "first").where(
        within_one_word(F.col("words"), F.col("first_words"))).select("at")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that are within one word of an earlier line of any document.

    Earlier means a smaller doc_id (null first), then the place in the text.  Of lines of fewer than
    ``min_words`` words, one word is too much: they are removed only if equal to an earlier line and at least
    ``min_chars`` characters long, spaces between words counted once.  So are lines in scripts without spaces.
    All other columns stay as they are, and so do rows that lose all lines: their text is then empty.
    A null text stays null; equal rows are treated alike, neither repeating the other.
    """
    halves = F.when(F.size("words") >= min_words, _halves(F.col("words"))).otherwise(F.array().cast("array<bigint>"))
    keys = stored(_lines(docs, min_words, min_chars).select("at", *_same(F.col("words")), halves.alias("halves")), "lines")
    firsts = stored(keys.groupBy("h", "h2").agg(
        F.min(F.struct("at", "halves")).alias("first"), F.count("*").alias("n")), "lines")
    repeats = _exact_repeats(keys, firsts).unionAll(_near_repeats(_candidates(docs, firsts)))
    drops = repeats.groupBy(*_row()).agg(F.collect_set("at.line").alias("drops"))

    rows = packed(docs).withColumn("row_hash", _row_hash("doc.doc_id", "doc.text"))
    joined = rows.join(drops, _same_row("doc.doc_id", "row_hash"), "left")
    left = let(F.split("doc.text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drops")), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("drops").isNull(), F.col("doc.text")).otherwise(left)
    return joined.select(*(text.alias(name) if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text freed of lines that repeat earlier ones."""
    return drop_repeated_lines(read(spark, data_dir, "documents"))
