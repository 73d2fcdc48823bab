"""Periodic runs in texts against a scan over all periods. All texts are made up for the tests."""

import random

from racelens.llm import periodic_runs


def plain_runs(words):
    """All runs by trying every period at every place, smallest period first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words):
    gone = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def test_runs_equal_a_scan_over_all_periods(spark):
    draw = random.Random(9)
    texts = []
    for _ in range(2000):
        words = []
        while draw.random() < 0.8:
            words += draw.choices("abc"[:draw.randrange(1, 4)], k=draw.randrange(1, 7)) * draw.randrange(1, 9)
            words = words[:len(words) - draw.randrange(2)]
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    texts += ["", None, " \n ", "long " * 60_000, "é 😀 " * 9, "no\xa0break " * 7]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = periodic_runs.find_periodic_runs(rows).collect()
    assert len(found) == len(texts)
    for row in found:
        words = [word.decode() for word in (texts[row.doc_id] or "").encode().split()]
        want = [(0, 60_000, 1)] if len(words) == 60_000 else plain_runs(words)
        assert [tuple(run) for run in row.runs] == want
        assert row.collapsed == ("long" if len(words) == 60_000 else collapsed(words))


def test_texts_are_cut_down_to_first_periods(spark):
    schema = "doc_id long, text string, found int, runs string"
    rows = [(1, "so it goes  on", 1, "x"), (1, "so it goes  on", 1, "x"), (2, "x " + "click here now " * 5 + "ok", 1, "y"), (None, None, None, None)]
    cut = periodic_runs.drop_periodic_repeats(spark.createDataFrame(rows, schema))
    assert cut.columns == ["doc_id", "text", "found", "runs"]
    assert sorted(str(r.text) for r in cut.collect()) == ["None", "so it goes  on", "so it goes  on", "x click here now ok"]
    assert periodic_runs.drop_periodic_repeats(spark.createDataFrame([], schema)).count() == 0
