"""Mixes documents to target weights of sources, languages and topics.

Token counts per source, language and topic are raked: each side's factors are scaled in
turn until the weighted counts meet all targets.  Targets can contradict each other, as where one
source holds nearly all of a language.  Then each factor goes only part of the way in every
pass, which settles on a compromise, and the unmet targets are reported.  Documents are then drawn with
probabilities in proportion to the product of their factors.  Sources may be many:
their factors stay in a table, and one pass of raking is one aggregation over
the counts.  Languages and topics are few and are held on the driver.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm.common import let, packed, read, stored, words

# Words that speak for a topic; a text belongs to the topic with most of them.
TOPIC_WORDS = {
    "law": ("license", "licensed", "copyright", "rights", "terms", "court", "contract", "warranty", "gesetz", "loi", "ley"),
    "technology": ("software", "data", "code", "api", "token", "server", "computer", "password", "version"),
    "health": ("health", "patient", "doctor", "disease", "treatment", "gesundheit", "santé", "salud"),
    "commerce": ("price", "buy", "shop", "order", "shipping", "sale", "preis", "prix", "precio"),
}
OTHER_TOPIC = "general"
# Target share of a category: its share of tokens to this power.  Below 1, small ones gain.
SOURCE_POWER, LANGUAGE_POWER, TOPIC_POWER = 0.7, 0.8, 0.9
KEEP_SHARE = 0.5
TOLERANCE = 1e-4
MAX_PASSES = 50
# Share of the way, on a log scale, that a factor goes to its target; the first at which weights settle and suffice is taken.
PULLS = (1.0, 0.9, 0.75, 0.5, 0.25, 0.0)
SETTLED = 1e-3
# No document's weight may fall below this part of the mean weight.
MIN_WEIGHT = 0.01
UNMET_SOURCES = 10
MAX_SIDES = 10_000
BROADCAST_SOURCES = 100_000
SEED = 17
_STEPS = 200


def _attributes(doc: Column) -> Column:
    """Source, language, topic and number of words of a document; a null source or language counts as empty."""
    topical = [word for terms in TOPIC_WORDS.values() for word in terms]

    def topic_of(found: Column) -> Column:
        counts = [F.struct(F.size(F.filter(found, lambda w: w.isin(list(terms)))).alias("n"), F.lit(-place).alias("place"),
                           F.lit(topic).alias("topic")) for place, (topic, terms) in enumerate(TOPIC_WORDS.items())]
        return F.when(F.size(found) > 0, F.array_max(F.array(*counts))["topic"]).otherwise(OTHER_TOPIC)

    return let(words(F.lower(doc["text"])), lambda all_words: F.struct(
        F.coalesce(doc["source"].cast("string"), F.lit("")).alias("source"),
        F.coalesce(doc["lang"].cast("string"), F.lit("")).alias("lang"),
        let(F.filter(all_words, lambda w: w.isin(topical)), topic_of).alias("topic"),
        F.size(all_words).cast("bigint").alias("n_tokens")))


def _shares(tokens: np.ndarray, power: float) -> np.ndarray:
    target = tokens ** power
    return target / target.sum()


def rake(cells: DataFrame) -> tuple[DataFrame, dict[tuple[str, str], float]]:
    """Factors that bring token counts ``cells(source, lang, topic, tokens)`` to their targets.

    Returns ``(source, factor)`` and a factor per language and topic; the
    weight of a document is their product.  Every cell must have tokens.  Targets that cannot be met
    together are met in part, with a warning that names them.
    """
    sides = cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).limit(MAX_SIDES + 1).collect()
    if len(sides) > MAX_SIDES:
        raise ValueError(f"more than {MAX_SIDES} pairs of language and topic: is lang a language?")
    langs, topics = (sorted({row[name] for row in sides}) for name in ("lang", "topic"))
    total = np.zeros((len(langs), len(topics)))
    for row in sides:
        total[langs.index(row["lang"]), topics.index(row["topic"])] = row["tokens"]
    lang_target, topic_target = _shares(total.sum(1), LANGUAGE_POWER), _shares(total.sum(0), TOPIC_POWER)

    place = F.array_position(F.lit(langs), F.col("lang")) * len(topics) + F.array_position(F.lit(topics), F.col("topic"))
    places = cells.select("source", (place - len(topics) - 1).cast("int").alias("place"), "tokens")
    rows = places.groupBy("source").agg(F.sum("tokens").alias("all"), F.collect_list(F.struct("place", "tokens")).alias("cells"))
    sources = stored(rows.withColumn("target", F.pow("all", F.lit(SOURCE_POWER))), "mixing")
    targets = sources.agg(F.sum("target")).first()[0]

    n_tokens = float(total.sum())
    by_lang, by_topic = np.ones(len(langs)), np.ones(len(topics))
    for pull in PULLS:
        offs = []
        for _ in range(MAX_PASSES):
            weights = F.lit(np.outer(by_lang, by_topic).ravel().tolist())
            weighted = F.aggregate("cells", F.lit(0.0), lambda s, c: s + c["tokens"] * F.get(weights, c["place"]))
            share = F.col("target") / targets
            factor = F.pow(share * n_tokens / weighted, F.lit(pull)) / n_tokens
            factors = sources.select("source", factor.alias("factor"), share.alias("share"), (factor * weighted).alias("reached"), "cells")
            sums = factors.select("factor", F.explode("cells").alias("c")).groupBy("c.place").agg(
                F.sum(F.col("factor") * F.col("c.tokens")), F.min("factor")).collect()
            now, lowest = np.zeros(total.size), np.full(total.size, np.inf)
            now[[row[0] for row in sums]] = [row[1] for row in sums]
            lowest[[row[0] for row in sums]] = [row[2] for row in sums]
            now = now.reshape(total.shape)
            shares = now * np.outer(by_lang, by_topic)
            least = (lowest.reshape(total.shape) * np.outer(by_lang, by_topic)).min() * n_tokens / shares.sum()
            offs.append(max(np.abs(shares.sum(1) - lang_target).max(), np.abs(shares.sum(0) - topic_target).max()))
            next_lang = (lang_target / (now @ by_topic)) ** pull
            next_topic = (topic_target / (next_lang @ now)) ** pull
            moved = max(np.abs(np.log(next_lang / by_lang)).max(), np.abs(np.log(next_topic / by_topic)).max())
            settled = offs[-1] < TOLERANCE if pull == 1 else moved < SETTLED
            if settled or pull == 1 and len(offs) > 5 and offs[-1] > 0.99 * offs[-6]:
                break
            by_lang, by_topic = next_lang, next_topic
        if settled and least >= MIN_WEIGHT:
            break
        by_lang, by_topic = np.ones(len(langs)), np.ones(len(topics))
    if pull < 1:
        _report_unmet(factors, {"language": (langs, shares.sum(1), lang_target), "topic": (topics, shares.sum(0), topic_target)})
    return factors.select("source", "factor"), {(lang, topic): float(a * b) for lang, a in zip(langs, by_lang)
                                                for topic, b in zip(topics, by_topic)}


def _report_unmet(factors: DataFrame, sides: dict[str, tuple[list[str], np.ndarray, np.ndarray]]) -> None:
    """Warn of the targets that are not met, the furthest first; of the sources only the furthest few are named."""
    mass = sides["language"][1].sum()
    off = F.abs(F.col("reached") / float(mass) - F.col("share"))
    rows = factors.select("source", F.col("reached") / float(mass), "share", off.alias("off")).where(
        F.col("off") >= TOLERANCE).orderBy(F.desc("off")).limit(UNMET_SOURCES).collect()
    unmet = [("source", row[0], row[1], row[2]) for row in rows]
    unmet += [(side, name, reached / mass, target) for side, (names, all_reached, all_targets) in sides.items()
              for name, reached, target in zip(names, all_reached, all_targets) if abs(reached / mass - target) >= TOLERANCE]
    unmet.sort(key=lambda u: -abs(u[2] - u[3]))
    warnings.warn("mixing targets contradict each other and are met in part: " + ", ".join(
        f"{side} {name!r} {reached:.4f} instead of {target:.4f}" for side, name, reached, target in unmet), stacklevel=3)


def _scale(weighted: DataFrame, keep_share: float) -> float:
    """Factor that turns weights into probabilities which keep ``keep_share`` of all tokens.

    A probability stops at 1.  Weights are summed up in steps of half a percent, so their table is small.
    """
    step = F.floor(F.log("weight") * _STEPS)
    rows = weighted.groupBy(step.alias("step")).agg(F.sum("tokens").alias("tokens")).collect()
    weight = np.exp((np.array([row["step"] for row in rows]) + 0.5) / _STEPS)
    tokens = np.array([row["tokens"] for row in rows], float)
    low, high = 0.0, 1 / weight.min()
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (tokens * np.minimum(1, middle * weight)).sum() < keep_share * tokens.sum() else (low, middle)
    return high


def _drawn(docs: DataFrame, keep_share: float, seed: int) -> DataFrame:
    """``docs`` as struct ``doc`` with ``a`` (its attributes), ``probability`` and ``kept``."""
    rows = packed(docs).withColumn("a", _attributes(F.col("doc")))
    cells = stored(rows.where("a.n_tokens > 0").groupBy("a.source", "a.lang", "a.topic").agg(
        F.sum("a.n_tokens").alias("tokens")), "mixing")
    if cells.isEmpty():
        return rows.withColumns({"probability": F.lit(0.0), "kept": F.lit(False)})
    factors, pairs = rake(cells)
    factors = stored(factors, "mixing")
    side = F.create_map(*(F.lit(x) for (lang, topic), factor in pairs.items() for x in (f"{lang}\n{topic}", factor)))
    weight = F.col("factor") * F.try_element_at(side, F.concat_ws("\n", "lang", "topic"))
    scale = _scale(cells.join(factors, "source").withColumn("weight", weight), keep_share)

    few = factors.count() <= BROADCAST_SOURCES
    named = factors.select(F.col("source").alias("of"), "factor")
    found = rows.join(F.broadcast(named) if few else named, F.col("a.source") == F.col("of"), "left")
    weight = F.col("factor") * F.try_element_at(side, F.concat_ws("\n", "a.lang", "a.topic"))
    chance = F.when(F.col("a.n_tokens") > 0, F.least(F.lit(1.0), scale * weight)).otherwise(0.0)
    ticket = F.pmod(F.xxhash64("doc.doc_id", "doc.text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return found.select("doc", "a", chance.alias("probability")).withColumn("kept", ticket < F.col("probability"))


def mixing_probabilities(docs: DataFrame, keep_share: float = KEEP_SHARE, seed: int = SEED) -> DataFrame:
    """``(doc_id, source, lang, topic, n_tokens, probability, kept)`` for every row of ``docs``.

    ``docs`` needs doc_id, text, source and lang.  About ``keep_share`` of all tokens are kept.  A category with less
    than its target is kept whole.  A text without words (null, empty) has probability 0.  Equal rows share one draw.
    """
    drawn = _drawn(docs, keep_share, seed)
    return drawn.select("doc.doc_id", "a.source", "a.lang", "a.topic", "a.n_tokens", "probability", "kept")


def sample_to_targets(docs: DataFrame, keep_share: float = KEEP_SHARE, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` drawn by ``mixing_probabilities``, all columns unchanged."""
    return _drawn(docs, keep_share, seed).where("kept").select("doc.*")


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's mixing probability, and whether it was drawn."""
    return mixing_probabilities(read(spark, data_dir, "documents"))
