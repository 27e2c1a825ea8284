"""Personal data against the plain patterns.  All addresses and numbers are made up for the test."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortflow.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, digits[::-1]))) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


CASES = ["a@b.com_x@y.org, é😀 me.you+z@mail-1.co.uk.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 9.9.9", "4111 1111 1111 1111 and 4111-1111-1111-1112",
         "+49 (30) 123-456-78. +1 2 +999999999999999999", "@@a@b a@b. a@b.c", "5500 0000 0000 0004 1", "1" * 30_000, "a" * 30_000 + "@", "1." * 9_000, "", "+1234567890 4111111111111111 10.0.0.1",
         "1.2.3.4@mail.com 4111111111111111@qq.com"]


def spans(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = pd_.find_personal_data(rows).collect()
    return {r.doc_id: [tuple(s) for s in r.base] for r in got}


def test_spans_equal_the_plain_patterns(spark):
    parts = st.sampled_from(["@", ".", "a", "b.c", "1", "22", "255", "256", " ", "-", "+", "(", "é", "😀", "4111111111111111", "+49301234567", "x@y.zz"])
    made = []
    settings(max_examples=400, deadline=None, database=None)(given(st.lists(parts, max_size=14))(lambda p: made.append("".join(p))))()
    texts = CASES + made
    assert spans(spark, texts) == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_words_that_give_a_value_away(spark):
    rows = [(i, f"{w} words here before the zebra ann@mail.example is {v} over there now") for i, (w, v) in enumerate(zip("abcdef", ["red", "blue", "old", "new", "wet", "dry"]))]
    rows += [(20 + i, f"{w} words here before the {w}horse {w}{i}@mail.example is {w}g over there now") for i, w in enumerate("ghijklmnop" * 3)]
    rows += [(90, None), (91, rows[0][1])]
    got = {r.doc_id: r for r in pd_.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    marked = {rows[0][1][s.start:s.end] for s in got[0].revealing}
    assert marked == {"zebra"} and got[91].revealing == got[0].revealing
    assert not got[90].base and not got[20].revealing
    out = spark.createDataFrame([(rows[0][1],)], "text string").select(
        pd_.sanitise(F.col("text"), F.array(*(F.struct(F.lit(s.start).alias("start"), F.lit(s.end).alias("end"), F.lit(s.rank).alias("rank"), F.lit(s.kind).alias("kind"))
                                              for s in got[0].base + got[0].revealing)))).first()[0]
    assert out == "a words here before the [TERM] [EMAIL] is red over there now"


def test_a_long_text_with_many_values(spark):
    text = "".join(f"é😀 {'word ' * (i % 9)}tell zebra a{i % 3}@mail.example or +4930123{i:05} now\n" for i in range(700))
    rows = spark.createDataFrame([(i, text[i * 40:]) for i in range(4)], "doc_id long, text string")
    found = pd_.find_personal_data(rows)
    for r in rows.join(found.select("doc_id", "base", "revealing"), "doc_id").withColumn("clean", pd_.sanitise(F.col("text"), F.col("base"))).collect():
        assert [tuple(s) for s in r.base] == plain_spans(r.text)
        out, at = "", 0
        for start, _, end, kind in plain_spans(r.text):
            if start >= at:
                out, at = f"{out}{r.text[at:start]}[{kind.upper()}]", end
        assert r.clean == out + r.text[at:]


def test_words_are_found_at_every_place_in_a_long_text(spark):
    def words(text, start, end):
        before = [m for m in re.finditer(r"[^\W\d_]+", text[:start]) if m.start() >= start - pd_.NEAR]
        after = [m for m in re.compile(r"[^\W\d_]+").finditer(text, end) if m.end() <= end + pd_.NEAR]
        return [(m.start(), m[0]) for m in before + after]

    text = "é😀 old zebra " * 400
    places = [(i, i + 5) for i in range(0, len(text) - 5, 97)]
    pages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{pd_.PAGE}}}"), F.lit(0))
    rows = spark.createDataFrame([(text, places)], "text string, places array<struct<start:int,end:int>>")
    got = rows.select(F.transform("places", lambda s: pd_._near_words(pages, s))).first()[0]
    assert [[tuple(w) for w in found] for found in got] == [words(text, *p) for p in places]


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a@b.cc"), (1, "a@b.cc")]])
def test_odd_tables(docs, rows):
    assert pd_.find_personal_data(docs(rows)).count() == len(rows)


def revealed(spark, texts):
    got = pd_.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[texts[r.doc_id][s.start:s.end] for s in r.revealing] for r in sorted(got, key=lambda r: r.doc_id)]


def test_revealing_words_are_marked_wherever_they_stand(spark):
    texts = [f"{w} Schmidt ann@mail.example {w}" + " and so on" * 20 + " schmidt" * (w == "red") for w in ("red", "old", "new", "wet", "dry")]
    texts += ["Nothing but Schmidt here", *(f"and so on {i * 'a'}" for i in range(60))]
    assert revealed(spark, texts) == [["Schmidt", "schmidt"], *[["Schmidt"]] * 5, *[[]] * 60]


def test_common_words_reveal_nothing(spark):
    texts = [f"{w} table ann@mail.example {w}" for w in ("red", "old", "new")] + [f"{i * 'a'} table" for i in range(40)]
    texts += [f"{i * 'b'} bob@mail.example" for i in range(9)]
    assert not any(revealed(spark, texts))


def test_names_beside_punctuation_and_at_the_start_reveal(spark):
    texts = ["Schmidt, ann@mail.example red", "(Schmidt) ann@mail.example old", "Schmidt ann@mail.example new", *(i * "a" for i in range(40))]
    assert revealed(spark, texts) == [*[["Schmidt"]] * 3, *[[]] * 40]
