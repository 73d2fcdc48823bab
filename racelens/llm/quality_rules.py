"""Quality rules: a threshold table compiled into column expressions over each text.

Everything is computed by Spark's own functions in the scan's stage: no user
function, no shuffle.  ``QUALITY_RULES`` is the production table; pass another to
change a threshold without touching the expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm.common import let, read, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = tuple("""
    the of and to a in that it is was for on with as be by at this what from an are or not have which
    la le de et les des un une du que en est pour dans qui sur au avec pas par il elle se ce
    der die und das den von zu mit ist auf für im ein eine nicht des dem sich auch als
    el los las y por para con no su una del lo al es como más o
    """.split())
# Codes of these languages, of two and of three letters.
STOP_WORD_LANGS = ("en", "eng", "fr", "fra", "fre", "de", "deu", "ger", "es", "spa")


class Rule(NamedTuple):
    """``metric`` must lie between ``least`` and ``most`` in texts of ``from_words`` words or more.

    With ``langs`` the rule judges only texts labelled with one of these languages, with ``spaced`` only
    texts that do, or do not, put spaces between words.
    """

    metric: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    langs: tuple[str, ...] | None = None
    spaced: bool | None = None


# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.  A "word" of such a
# text is a whole clause or line, so it is judged by characters and lines instead.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"

QUALITY_RULES = (
    Rule("n_words", least=10, spaced=True),
    Rule("word_chars", least=40, spaced=False),
    Rule("repeat_ratio", most=0.20),
    Rule("symbol_ratio", most=0.10),
    Rule("stop_word_ratio", least=0.05, from_words=50, langs=STOP_WORD_LANGS),
    Rule("dup_line_ratio", most=0.50),
    Rule("symbols_per_char", most=0.05, spaced=False),
    Rule("mean_word_chars", most=15.0, from_words=50, spaced=True),
)


def _repeated_words(found: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words which occurs again in the text.

    Windows are compared by 64-bit hash.  Only a text with a repeated window pays
    for sorting them to find their places.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at,
                                                                                   F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def twice(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, i: (F.get(ordered, i + 1)["hash"] == w["hash"])
                        | (F.get(ordered, i - 1)["hash"] == w["hash"]))
        return let(F.array_sort(F.transform(same, lambda w: w["at"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), twice))

    windows = F.transform(F.sequence(F.lit(1), F.size(found) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(found, i, WINDOW)))
    return F.when(F.size(found) < WINDOW + 1, 0).otherwise(let(windows, count))


def text_metrics(text: Column) -> Column:
    """Counts over one text as a struct; a null text has no words, lines or symbols."""
    text = F.coalesce(text, F.lit(""))
    marked = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def unspaced(found: Column) -> Column:
        # Texts of ordinary words need no closer look.
        chars = F.length(text)
        own = F.length(F.regexp_replace(text, f"[^{UNSPACED}]+", ""))
        return F.when((F.size(found) < 10) | (chars > 10 * F.size(found)), 2 * own > chars).otherwise(False)

    def counts(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("bigint").alias("n_words"), unspaced(found).alias("unspaced"),
            F.aggregate(found, F.lit(0).cast("bigint"), lambda total, w: total + F.length(w)).alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("bigint").alias("n_symbols"),
            let(lines, lambda all_lines: F.struct(
                F.size(all_lines).alias("all"),
                (F.size(all_lines) - F.size(F.array_distinct(all_lines))).alias("dup"))).alias("lines"),
            _repeated_words(found).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(found, lambda w: w.isin(marked))).alias("n_stop_words"))

    return let(words(text), counts)


def _ratios(m: Column) -> dict[str, Column]:
    per_word = F.greatest(m["n_words"], F.lit(1))
    return {"n_words": m["n_words"], "repeat_ratio": m["n_repeat_words"] / per_word,
            "symbol_ratio": m["n_symbols"] / per_word, "stop_word_ratio": m["n_stop_words"] / per_word,
            "word_chars": m["word_chars"], "symbols_per_char": m["n_symbols"] / F.greatest(m["word_chars"], F.lit(1)),
            "dup_line_ratio": m["lines"]["dup"] / F.greatest(m["lines"]["all"], F.lit(1)),
            "mean_word_chars": m["word_chars"] / per_word}


def _lang(docs: DataFrame) -> Column:
    """Language code of each row without region or script (``en`` for ``en-GB``); empty if unknown."""
    label = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return F.coalesce(F.lower(F.regexp_extract(label, "^[A-Za-z]+", 0)), F.lit(""))


def passes(metrics: Column, lang: Column, rules: tuple[Rule, ...] = QUALITY_RULES) -> Column:
    """Whether a text with these ``text_metrics`` and this language code meets every rule."""
    ratios, verdict = _ratios(metrics), F.lit(True)
    for rule in rules:
        value, applies = ratios[rule.metric], metrics["n_words"] >= rule.from_words
        if rule.langs is not None:
            applies &= lang.isin(list(rule.langs))
        if rule.spaced is not None:
            applies &= metrics["unspaced"] != F.lit(rule.spaced)
        if rule.least is not None:
            verdict &= ~applies | (value >= rule.least)
        if rule.most is not None:
            verdict &= ~applies | (value <= rule.most)
    return verdict


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = QUALITY_RULES) -> DataFrame:
    """One row per row of ``docs(doc_id, text, lang)``: its counts, ``base_failed`` and ``kept``.

    Without a ``lang`` column, rules for certain languages judge no text.

    ``base_failed`` marks texts of fewer than ten words or with more than a fifth of the
    words in repeated five-word windows; they are never kept, whatever the table says.
    """
    failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    return docs.select("doc_id", text_metrics(F.col("text")).alias("m"), _lang(docs).alias("lang")).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols",
        F.col("m.lines.dup").cast("bigint").alias("n_dup_lines"), "m.n_repeat_words",
        failed.alias("base_failed"), (~failed & passes(F.col("m"), F.col("lang"), rules)).alias("kept"))


def keep_quality(docs: DataFrame, rules: tuple[Rule, ...] = QUALITY_RULES) -> DataFrame:
    """The rows of ``docs`` whose text meets every rule, all columns unchanged.

    A null text counts as empty and is dropped; repeated rows are judged alike, and texts are read whole.
    """
    judged = docs.select(F.struct("*").alias("doc"), _lang(docs).alias("lang")).withColumn("m", text_metrics(F.col("doc.text")))
    return judged.where(passes(F.col("m"), F.col("lang"), rules)).select("doc.*")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and quality verdict of every document."""
    return judge_quality(read(spark, data_dir, "documents"))
