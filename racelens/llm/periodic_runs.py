"""Finds words that repeat periodically within a text: the same stretch four times in a row or more.

A *run* is a stretch of consecutive words that repeats with a smallest period and that no neighbouring word
extends.  The first two periods of a run are a maximal pair: two places followed by the same words, with
different words before them and after.  So the runs of a text are its maximal pairs whose distance is small
enough against what they share.  They are read off the text's suffix array: its LCP intervals are joined from the
longest common prefixes to the shortest, each interval keeps its places in order with the word on the left of each as its
class, and only neighbouring places of different classes are compared.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelens.llm.common import packed

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Words sorted at once; a longer text is sorted alone.
PART_WORDS = 200_000
# Words that two places of a run share at least: six words of period one share five.
_SHARED = min(max(LEAST_WORDS, LEAST_PERIODS * p) - p for p in range(1, LEAST_WORDS + 1))
# The longest power of two below that.
_ALONE_AFTER = 1 << (_SHARED - 1).bit_length() - 1


class Run(NamedTuple):
    """``length`` words from word number ``start`` on that repeat every ``period`` words."""

    start: int
    length: int
    period: int


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """Words of all texts as numbers, one text after another; words of different texts have different numbers."""
    words = pa.array([word for text in texts for word in text], pa.binary()).dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    return owner * max(1, len(words.dictionary)) + words.indices.to_numpy(zero_copy_only=False)


def repeated_suffixes(words: np.ndarray) -> np.ndarray:
    """Places in the order of the words that follow them, but only places whose first words come again.

    Prefix doubling: places sorted by their first 1, 2, 4, ... words.  A place that is alone in its group is in order
    already, and drops out; one alone after ``_ALONE_AFTER`` words shares too little with any other to be in a run.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    heads = np.flatnonzero(np.diff(words[order], prepend=-1))
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    slots, sizes = np.arange(n), np.diff(heads, append=n)
    rank[order] = np.repeat(heads, sizes)
    repeated, length = None, 1
    while True:
        alone = np.repeat(sizes == 1, sizes)
        slots = slots[~alone]
        if length == _ALONE_AFTER:
            repeated = slots
        if not len(slots):
            return order[repeated] if repeated is not None else slots
        places = order[slots]
        keys = rank[places] * (n + 1) + rank[np.minimum(places + length, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        places, keys = places[by_key], keys[by_key]
        order[slots] = places
        heads = np.flatnonzero(np.diff(keys, prepend=-1))
        sizes = np.diff(heads, append=len(keys))
        rank[places] = np.repeat(slots[heads], sizes)
        length *= 2


def _common_prefixes(words: list[int], order: list[int]) -> list[int]:
    """How many words each place of ``order`` shares with the one before it; 0 for the first.

    A place shares at least one word less than the place before it in the text, as long as that leaves the words by
    which ``order`` was chosen.  So all comparisons together take linear time.
    """
    before = dict(zip(order[1:], order))
    shared, common, last, end = {}, 0, -2, len(words)
    for place in sorted(before):
        other = before[place]
        common = common - 1 if place == last + 1 and common > _ALONE_AFTER else 0
        most = end - max(place, other)
        while common < most and words[place + common] == words[other + common]:
            common += 1
        shared[place], last = common, place
    return [shared.get(place, 0) for place in order]


def runs_of(words: np.ndarray) -> list[Run]:
    """Runs of a sequence of numbered words in no order."""
    order = repeated_suffixes(words).tolist()
    if not order:
        return []
    words = words.tolist()
    found: dict[tuple[int, int], int] = {}

    def join(one: list[int], other: list[int], common: int) -> list[int]:
        """Unite two intervals whose places share ``common`` words, and enter the runs that start with a pair across them."""
        if len(one) < len(other):
            one, other = other, one
        for place in other:
            insort(one, place)
        for place in other:
            at = bisect_left(one, place)
            for first, second in zip(one[max(at - 1, 0):at + 1], one[max(at - 1, 0) + 1:at + 2]):
                period = second - first
                if ((LEAST_PERIODS - 1) * period <= common and period + common >= LEAST_WORDS
                        and (first == 0 or words[first - 1] != words[second - 1])):
                    # A pair within ``other`` was entered before, with all the words that it shares.
                    found.setdefault((first, period), period + common)
        return one

    open_intervals: list[tuple[int, list[int]]] = []
    current = [order[0]]
    for place, common in zip([*order[1:], None], [*_common_prefixes(words, order)[1:], 0]):
        while open_intervals and open_intervals[-1][0] > common:
            shared, places = open_intervals.pop()
            current = join(places, current, shared)
        if open_intervals and open_intervals[-1][0] == common:
            shared, places = open_intervals.pop()
            open_intervals.append((common, join(places, current, common)))
        elif common >= _SHARED:
            open_intervals.append((common, current))
        current = [place]
    return [Run(start, length, period) for (start, period), length in found.items()]


def runs_of_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """Runs of each text, ordered by start and period."""
    starts = np.cumsum([0, *map(len, texts)])
    found: list[list[Run]] = [[] for _ in texts]
    for start, length, period in sorted(runs_of(_numbered(texts))):
        owner = int(np.searchsorted(starts, start, side="right")) - 1
        found[owner].append(Run(start - int(starts[owner]), length, period))
    return found


def without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    """Words joined by one space, without those that a run holds after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[place] for place in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def _parts(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    part, size = [], 0
    for text in texts:
        words = (text.as_py() or b"").split()
        if part and size + len(words) > PART_WORDS:
            yield part
            part, size = [], 0
        part.append(words)
        size += len(words)
    if part:
        yield part


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
_FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _search(texts: pa.Array) -> Iterator[list[pa.Array]]:
    """Runs and collapsed texts of a binary array, some texts at a time."""
    for part in _parts(texts):
        runs = runs_of_texts(part)
        yield [pa.array([[run._asdict() for run in of_text] for of_text in runs], _RUNS),
               pa.array(map(without_repeats, part, runs), pa.binary()).cast(pa.string())]


def periodic_runs(text: Column) -> Column:
    """Struct of a text's ``runs``, ordered by start and period, and of the text without their repeats, ``collapsed``."""
    @F.arrow_udf(f"struct<{_FOUND}>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _search(batch):
                yield pa.StructArray.from_arrays(columns, ["runs", "collapsed"])

    return found(text.cast("binary"))


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs(doc_id, text)``, repeated rows included.

    A null or empty text has no runs and an empty collapsed text; a null doc_id stays null, other columns are ignored, and an
    empty table gives no rows.  Texts are searched whole: a task's memory grows with its longest text.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for columns in _search(batch.column("text")):
                ids = batch.column("doc_id").slice(done, len(columns[0]))
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "runs", "collapsed"])
                done += len(ids)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(search, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_FOUND}")


def drop_periodic_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each run in ``text`` cut down to its first period; texts without a run stay as they are."""
    found = packed(docs).withColumn("found", periodic_runs(F.col("doc.text")))
    text = F.when(F.size("found.runs") > 0, F.col("found.collapsed")).otherwise(F.col("doc.text"))
    return found.select(*(text.alias(name) if name.lower() == "text" else F.col("doc")[name].alias(name)
                          for name in docs.columns))
