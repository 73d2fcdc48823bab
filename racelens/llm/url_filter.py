"""URL filter: host and path rules first, then a weighted vocabulary of unwanted terms.

An Aho-Corasick automaton finds all terms in one pass over host and path.  A term
counts only as a whole: no ASCII letter or digit may touch it.  One strict term
blocks a URL, soft terms only if several different ones occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm.common import read

# Terms that mark a site of gambling, pornography, or sold medicine by themselves.
STRICT_TERMS = ("casino", "casinos", "porn", "porno", "xxx", "hentai", "escort", "escorts", "camgirls", "viagra",
                "cialis", "phentermine", "jackpot", "roulette", "sportsbook")
# Terms that are harmless alone but not together.
SOFT_TERMS = ("adult", "x", "sex", "sexy", "nude", "hot", "dating", "free", "bet", "bets", "betting", "poker", "slots",
              "win", "winner", "bonus", "spam", "farm", "pills", "pharmacy", "loan", "loans", "payday", "replica",
              "warez", "crack", "torrent", "cheap", "clickbait")
MIN_SOFT = 2


class UrlRule(NamedTuple):
    """Verdict for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


URL_RULES = (UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"),
             UrlRule("block", "example.org", "/en/1"), UrlRule("allow", "com", "/fr/"),
             UrlRule("block", "com", "/de/"))


def _host_and_path(url: Column) -> tuple[Column, Column]:
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def _longest_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """First rule that fits, tried from the longest to the shortest; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def count_terms(address: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Different strict and soft terms that stand by themselves in a lower-cased address."""
    hits = set()
    for end, (term, strict) in automaton.iter(address):
        start = end - len(term) + 1
        around = address[max(0, start - 1):start] + address[end + 1:end + 2]
        if not any(c.isascii() and c.isalnum() for c in around):
            hits.add((term, strict))
    strict = sum(s for _, s in hits)
    return strict, len(hits) - strict


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule] = URL_RULES, strict: Iterable[str] = STRICT_TERMS,
               soft: Iterable[str] = SOFT_TERMS, min_soft: int = MIN_SOFT) -> DataFrame:
    """``(page_id, host, path, rule, verdict, n_strict, n_soft)`` for every row of ``pages(page_id, url)``.

    The longest rule that fits decides; without one the vocabulary does.  A null
    url, or one without ``://``, has an empty host and path, which no rule or term fits:
    it is allowed.
    """
    terms = {**{t: False for t in soft}, **{t: True for t in strict}}

    @F.pandas_udf("struct<n_strict:int,n_soft:int>")
    def terms_in(addresses: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, is_strict in terms.items():
            automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()
        for batch in addresses:
            yield pd.DataFrame([count_terms(a, automaton) for a in batch], columns=["n_strict", "n_soft"])

    host, path = _host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = split.select("*", _longest_rule(F.col("host"), F.col("path"), rules).alias("fit"),
                          terms_in(F.concat("host", F.lower("path"))).alias("hits"))
    blocked = (F.col("hits.n_strict") > 0) | (F.col("hits.n_soft") >= min_soft)
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "hits.n_strict", "hits.n_soft")


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return judge_urls(read(spark, data_dir, "pages"))
