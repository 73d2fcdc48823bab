"""Scores texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a token's class from the token before it.  The most frequent words have
a class each, all others share classes by their last letters, within which a word's
share of the count decides.  All training texts are counted; the classes of neighbouring tokens form a table of
fixed size, and on that table the expected noise-contrastive loss is minimised in numpy.
The counts of very frequent words travel to the tasks; those of all others, however many there are, are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm.common import read, stored

MODEL_WORDS = 512
ENDING_CLASSES = 64
FREQUENT_WORDS = 1 << 16
ADDED = 0.1
DIMENSIONS = 24
STEPS = 300
NOISE_PER_TOKEN = 10
LEARNING_RATE = 0.05
_CLASSES = MODEL_WORDS + ENDING_CLASSES + 1
_END = _CLASSES - 1
_COUNTED_WORDS = 300_000


class Counts(NamedTuple):
    """Token counts of the training texts: the whole table, its most frequent words, and totals with the end tokens."""

    table: DataFrame
    frequent: dict[bytes, int]
    n_docs: int
    n_tokens: int
    n_distinct: int


def is_held_out(doc_id: Column) -> Column:
    """Every tenth document by checksum of its id is kept from training; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def count_words(docs: DataFrame) -> Counts:
    """Count all tokens of ``docs(text)``; A-Z count as lower case, and each text ends with one end token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                              ["word", "n"])

        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update((text.as_py() or b"").lower().split())
                if len(found) > _COUNTED_WORDS:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    table = stored(texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    frequent = table.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    n_docs = docs.count()
    total = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return Counts(table, dict(zip(frequent.column("word").to_pylist(), frequent.column("n").to_pylist())),
                  n_docs, total[0] + n_docs, total[1] + (n_docs > 0))


def _ending(word: bytes) -> int:
    return MODEL_WORDS + crc32(word[-2:]) % ENDING_CLASSES


def _classes(frequent: dict[bytes, int]) -> dict[bytes, int]:
    return {word: place if place < MODEL_WORDS else _ending(word) for place, word in enumerate(frequent)}


def count_neighbours(docs: DataFrame, frequent: dict[bytes, int]) -> np.ndarray:
    """How often each class follows each class in ``docs(text)``; a text starts after an end token."""
    class_of = _classes(frequent)

    def pairs_in(found: list[int]) -> np.ndarray:
        ids = np.array(found)
        return np.bincount(ids[:-1] * _CLASSES + ids[1:], minlength=_CLASSES ** 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CLASSES ** 2, np.int64)
        found = [_END]
        for batch in batches:
            for text in batch.column("text"):
                words = (text.as_py() or b"").lower().split()
                found += [class_of[w] if w in class_of else _ending(w) for w in words]
                found.append(_END)
                if len(found) > _COUNTED_WORDS:
                    total += pairs_in(found)
                    found = [_END]
        total += pairs_in(found)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    pairs = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(_CLASSES ** 2)
    table[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    return table.reshape(_CLASSES, _CLASSES)


def train(neighbours: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Natural log-probabilities of each class after each class, normalised over the classes.

    Score of class w after class v: r_w . (M r_v) + b_w with one vector r per class.
    The loss takes the expectation over all data and noise instead of drawing them, so training is exact and repeatable.
    """
    size = len(neighbours)
    joint = (neighbours + 1e-6) / (neighbours + 1e-6).sum()
    before, noise = joint.sum(1), joint.sum(0)
    random = np.random.default_rng(0)
    weights = [random.normal(0, 0.1, (size, DIMENSIONS)), np.eye(DIMENSIONS), np.log(noise)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    drawn = NOISE_PER_TOKEN * before[:, None] * noise
    for step in range(1, steps + 1):
        vectors, mixing, bias = weights
        context = vectors @ mixing
        score = context @ vectors.T + bias
        is_data = 1 / (1 + np.exp(np.clip(np.log(NOISE_PER_TOKEN * noise) - score, -50, 50)))
        slope = drawn * is_data - joint * (1 - is_data)
        back = slope @ vectors
        gradients = [slope.T @ context + back @ mixing.T, vectors.T @ back, slope.sum(0)]
        for weight, gradient, mean, square in zip(weights, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            weight -= LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    vectors, mixing, bias = weights
    score = vectors @ mixing @ vectors.T + bias
    highest = score.max(1, keepdims=True)
    return score - highest - np.log(np.exp(score - highest).sum(1, keepdims=True))


def _class_totals(counts: Counts) -> np.ndarray:
    """Per class of shared words the log10 of its smoothed total, one place for unseen words included; 0 for single words."""
    named = [word for word, _ in zip(counts.frequent, range(MODEL_WORDS))]
    ending = F.crc32(F.expr("substring(word, -2, 2)")) % ENDING_CLASSES
    shared = counts.table.where(~F.col("word").isin(named)) if named else counts.table
    totals = np.full(_CLASSES, math.log10(ADDED))
    totals[:len(named)] = totals[_END] = 0
    for place, n, distinct in shared.groupBy(ending.alias("c")).agg(F.sum("n"), F.count("*")).collect():
        totals[MODEL_WORDS + place] = math.log10(n + ADDED * (distinct + 1))
    return totals


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on nine tenths of ``docs(doc_id, text)`` and score every row.

    ``base_score`` is the log10 probability under smoothed single-token counts, ``score`` that of the model, both with the end
    token.  ``n_known`` counts tokens seen in training, ``train_tokens`` all tokens trained on.  A null text counts as
    empty: its one token is the end.  Rows that repeat are scored one by one; an empty table gives no rows.
    """
    training = docs.where(~is_held_out(F.col("doc_id")))
    counts = count_words(training)
    after = train(count_neighbours(training, counts.frequent)) / math.log(10)
    totals, class_of, frequent = _class_totals(counts), _classes(counts.frequent), counts.frequent
    place_of = {word: place for place, word in enumerate(frequent)}
    classes = np.fromiter(class_of.values(), np.int64, len(class_of))
    logs = np.log10(np.fromiter(frequent.values(), np.float64, len(frequent)) + ADDED)
    n_end, end_log = counts.n_docs, math.log10(counts.n_docs + ADDED)
    each = math.log10(counts.n_tokens + ADDED * (counts.n_distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("word", "row", "n", "doc_id", "n_tokens", "n_known", "base", "score")}
            for row, doc_id, text in zip(*map(batch.column, ("row", "doc_id", "text"))):
                row, doc_id, words = row.as_py(), doc_id.as_py(), (text.as_py() or b"").lower().split()
                places = np.array([place_of.get(w, -1) for w in words], np.int64)
                rare = places < 0
                rare_words = [words[i] for i in np.flatnonzero(rare)]
                ids = np.full(len(words) + 2, _END)
                ids[1:-1][~rare] = classes[places[~rare]]
                ids[1:-1][rare] = [_ending(w) for w in rare_words]
                known = logs[places[~rare]]
                shared = ids[1:-1] >= MODEL_WORDS
                model = after[ids[:-1], ids[1:]].sum() + known[shared[~rare]].sum() - totals[ids[1:-1]][shared].sum()
                found = Counter(rare_words)
                # The text's own row stands first, under a key with a space, which is no word.
                out["word"] += [b" %d" % row, *found.keys()]
                out["n"] += [0, *found.values()]
                out["row"] += [row] * (len(found) + 1)
                blank = [None] * len(found)
                for name, value in (("doc_id", doc_id), ("n_tokens", len(words) + 1),
                                    ("n_known", len(known) + (n_end > 0)),
                                    ("base", float(known.sum()) + end_log - each * (len(words) + 1)), ("score", float(model))):
                    out[name] += [value, *blank]
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("word", pa.binary())] + [(c, pa.int64()) for c in ("row", "n", "doc_id", "n_tokens", "n_known")]
                + [(c, pa.float64()) for c in ("base", "score")]))

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.col("text").cast("binary").alias("text"))
    parts = texts.mapInArrow(score, "word binary, row bigint, n bigint, doc_id bigint, n_tokens bigint, n_known bigint, "
                                    "base double, score double")
    seen = F.coalesce("seen", F.lit(0))
    joined = parts.join(counts.table.withColumnRenamed("n", "seen"), "word", "left")
    rare_log = F.sum(F.col("n") * F.log10(seen + ADDED))
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(seen > 0, F.col("n")).otherwise(0))).alias("n_known"),
        (F.max("base") + rare_log).alias("base_score"), (F.max("score") + rare_log).alias("score")).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(counts.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def run_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under the model and under single-token counts."""
    return score_texts(read(spark, data_dir, "documents"))
