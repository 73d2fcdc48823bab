"""Personal data in texts against patterns applied plainly. All addresses, names and numbers are made up for the tests."""

import random
import re

import pytest

from racelens.llm import personal_data
from racelens.llm.personal_data import KINDS

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain(text):
    digits = lambda found: [int(d) for d in re.findall("[0-9]", found)]
    checks = [(EMAIL, lambda f: True), (IP, lambda f: all(int(p) <= 255 for p in f.split("."))),
              (CARD, lambda f: 14 <= len(digits(f)) <= 19 and luhn(digits(f))), (PHONE, lambda f: 10 <= len(digits(f)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(checks)
                  for m in pattern.finditer(text) if holds(m.group()))


def found_in(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}


def test_known_forms_equal_the_patterns(spark):
    draw = random.Random(8)
    pieces = ["a.b", "@", "x-y.org", ".", "1.2.3.4", "255", "256", "007", "+1", "(", ")", " ", "-", "4111 1111 1111 1111", "555", "0199", "%", "é", "\n"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(1, 14))) for _ in range(3000)]
    texts += ["", None, "+49 30 1234567 ann@mail.example.com 10.0.0.1 4111-1111-1111-1111", "a" * 100_000 + "@b.c", "1." * 50_000]
    found = found_in(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i].known] == plain(text or ""), text


@pytest.mark.parametrize("disguise, kind", [
    ("jo dot doe at example dot com", "email"), ("jo[at]example[dot]com", "email"), ("jo (at) example.com", "email"),
    ("jо@exаmple.com", "email"), ("ｊｏ＠example．com", "email"), ("jo​@exam­ple.com", "email"),
    ("192[.]168[.]1[.]17", "ip"), ("４１１１ 1111 1111 1111", "card"), ("plus four nine three zero one two three four five six seven", "phone"),
    ("+1 (743) five five five 0199", "phone"), ("fünf fünf fünf eins zwei drei vier fünf sechs sieben", "phone")])
def test_disguises_map_back_to_the_source(spark, disguise, kind):
    text = f"“😀 write to {disguise}, s'il vous plaît"
    found = found_in(spark, [text])[0]
    assert not found.known and [(KINDS[s.kind], text[s.start:s.end]) for s in found.disguised] == [(kind, disguise)]


def test_ordinary_texts_are_left_alone(spark):
    texts = ["Look at the dot on the map.", "walk at example.com", "one two three, all six or seven", "Это обычный текст — без данных.",
             "See 3.14 and 12 or 1999-2004", "un deux trois"]
    assert not any(r.known or r.disguised for r in found_in(spark, texts).values())


def test_masked_texts_keep_their_rows(spark):
    text = "ann@mail.example.com or ann at mail dot example dot com"
    schema = "doc_id long, text string, found int, doc string, masked int"
    rows = [(1, text, 1, "x", 1), (1, text, 1, "x", 1), (None, None, None, None, None), (2, "", 0, "", 0)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, schema))
    assert masked.columns == ["doc_id", "text", "found", "doc", "masked"]
    assert sorted(str(r.text) for r in masked.collect()) == ["", "None", "[email] or [email]", "[email] or [email]"]
    empty = spark.createDataFrame([], schema)
    assert personal_data.mask_personal_data(empty).count() == personal_data.find_personal_data(empty).count() == 0
