"""Quality, toxicity, contamination and recurring lines.  All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import decontamination, line_templates, quality, simhash, toxicity
from cohortflow.llm.common import may_match, read
from cohortflow.llm.labelled import fit_logistic

ODD = [(1, None), (2, ""), (3, " \n \n"), (None, "no id here"), (4, "x" * 200_000), (4, "x" * 200_000), (5, "é😀\x00 ok")]


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "do", "ki", "lu", "me", "ra", "ti"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_held_out_labels_are_predicted(spark, sf001):
    scores = toxicity.toxicity_scores(spark, sf001)
    seen = scores.join(read(spark, sf001, "labels"), "doc_id").collect()
    assert scores.count() == read(spark, sf001, "documents").count()
    right = [r.predicted == r.toxic for r in seen if r.held_out]
    assert sum(right) / len(right) >= 0.95
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in seen)
    good = quality.document_quality(spark, sf001).join(read(spark, sf001, "labels"), "doc_id").collect()
    assert sum(r.good == bool(r.quality) for r in good) / len(good) >= 0.97


def test_folding_and_exception_phrases():
    assert toxicity.fold("Ѕtup1d! m0rön") == " stupid  moron "
    match = toxicity.Matcher({"trash": 2.0, "moron": 3.0})
    assert match.measure("the trash can")[0] == 0 and match.measure("trash-talk")[0] > 0
    for before in ("\u201c", "\u2014", "\u00a1", "\u2026", "\u00ab", "\u3010", "\u2764\ufe0f"):
        assert match.measure(f"so{before}moron\u201d")[0] > 0
    assert toxicity.fold("हिन्दी") == " हिन्दी "
    assert match.measure("M0RONS") > match.measure("one M0RON among many other words") > match.measure("oxymoron") == (0.0, 0.0)


@pytest.mark.parametrize("rows", [[], ODD])
def test_scores_of_odd_tables(spark, docs, rows):
    labels = spark.createDataFrame([(1, 0, 1), (2, None, None), (4, 1, 0), (None, 1, 1), (99, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        assert toxicity.score_toxicity(docs(rows), known).where("score BETWEEN 0 AND 1").count() == len(rows)
        judged = quality.classify_quality(docs(rows), known, "digest", "digest")
        assert judged.where("score BETWEEN 0 AND 1 AND good IS NOT NULL").count() == len(rows)
        assert quality.drop_low_quality(docs(rows), known, "digest", "digest").columns == ["doc_id", "text", "digest"]


def test_sparse_sites_lean_on_their_host_and_large_ones_on_themselves(spark):
    junk = "## ## ## !! ##"
    rows = [(i, prose(i), "good", "a") for i in range(60)] + [(100 + i, junk, "bad", "a") for i in range(60)] + [
        (200, prose(1), "bad", "b"), (201, prose(2), "good", "b"), (202, prose(3), "new", "c")]
    labels = spark.createDataFrame([(i, int(i < 100)) for i in [*range(9), *range(100, 109)]], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.classify_quality(spark.createDataFrame(rows, "doc_id long, text string, host string, path string"), labels, "host", "path").collect()}
    assert got[200].site_score < got[202].site_score < got[201].site_score
    assert not got[100].good and got[0].good


def test_logistic_fit_with_one_class():
    import numpy as np
    assert fit_logistic(np.zeros((3, 2)), np.ones(3))[0] > 0 > fit_logistic(np.zeros((3, 2)), np.zeros(3))[0]


def overlap(part, text, run=5):
    part, text = (re.findall(r"\w+", x.lower()) for x in (part, text))
    run = min(run, len(part))
    runs = {tuple(part[i:i + run]) for i in range(len(part) - run + 1)}
    return len(runs & {tuple(text[i:i + run]) for i in range(len(text))}) / len(runs)


def test_contamination_matches_brute_force(spark, docs):
    items = [(i, prose(1000 + i, 20 + i), prose(2000 + i, 1 + i % 7)) for i in range(40)] + [(90, None, None), (91, "", None)]
    rng, rows = random.Random(2), []
    for d in range(150):
        words = prose(d, rng.randint(0, 400)).split()
        if d % 3 == 0:
            _, q, a = items[d % 40]
            put = (q + " " + a).split() if d % 2 else q.split()  # with or without the answer
            for _ in range(d % 5 % 3):
                put[rng.randrange(len(put))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = put
        rows.append((d, ", ".join(words).upper()))
    table = spark.createDataFrame(items, "item_id long, text string, answer string")
    for answer in (None, "answer"):
        found = decontamination.find_contamination(docs(rows), table, answer=answer, items_in_shard=15)
        expected = {(d, i) for d, t in rows for i, q, a in items[:40] if overlap(q, t) >= 0.8 and (not answer or overlap(a, t) >= 0.8)}
        assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and expected
    assert decontamination.find_contamination(docs(ODD), table).count() == 0
    assert decontamination.drop_contaminated(docs(ODD), table.limit(0)).count() == len(ODD)


def test_recurring_lines_stay_once(docs):
    shared, log = prose(1, 55), "user 17 logged in from the {} office on day 2024-05-0{} at noon"
    rows = [(i, f"{prose(10 + i)}\n{shared if i % 2 else prose(50 + i)}\n{log.format(['east', 'west', 'old'][i % 3], i)}\nhi\n\n{prose(80 + i)}") for i in range(9)]
    rows += [(20, rows[3][1]), (21, prose(99) + "\n" + prose(98)), (22, None), (None, rows[3][1])]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs(rows), least_short=11).collect()}
    assert 20 not in got and got[22] is None and got[None] == rows[3][1] and got[21] == rows[10][1] and got[0] == rows[0][1]
    for i in range(1, 9):
        lines = rows[i][1].split("\n")
        assert got[i].split("\n") == [x for n, x in enumerate(lines) if n != 2 and not (n == 1 and i % 2 and i > 1)]
    short = line_templates.drop_recurring_lines(docs([(i, f"all rights reserved\n{prose(i)}") for i in range(12)]))
    assert short.where("text LIKE 'all%'").count() == 1
    assert line_templates.drop_recurring_lines(docs([])).count() == 0
    assert line_templates.drop_recurring_lines(docs(ODD)).count() == len(ODD)


def kept(docs, rows, **options):
    return {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs(rows), **options).collect()}


def test_a_mostly_copied_document_keeps_its_own_text(docs):
    shared = "\n".join([*(prose(100 + i, 12) for i in range(9)), "a short line"])
    got = kept(docs, [(1, shared), (2, f"{shared}\n{prose(7, 10)}"), (3, f"{shared}\nmy own\n* * *"), (4, f"{shared}\n\n* * *"), (4, prose(8))])
    assert got == {1: shared, 2: f"a short line\n{prose(7, 10)}", 3: "a short line\nmy own\n* * *", 4: prose(8)}


def test_a_repeated_id_does_not_lose_unique_text(spark, docs):
    rows = [(3, prose(1)), (7, prose(1)), (7, prose(2)), (8, prose(1)), (9, f"{prose(3)} {prose(500)}"), (9, prose(4))]
    left = {(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs(rows)).collect()}
    assert {t for _, t in left} == {t for _, t in rows} and (8, prose(1)) not in left
    items = spark.createDataFrame([(1, prose(500))], "item_id long, text string")
    assert {(r.doc_id, r.text) for r in decontamination.drop_contaminated(docs(rows), items).collect()} == {*rows} - {rows[4]}


def test_columns_may_have_any_names(docs):
    rows = docs([(i, f"{prose(1)}\n{prose(i)}") for i in range(2, 5)])
    for name in ("_lines", "_id", "_hash", "lines", "known", "doc", "text_hash", "hash", "id"):
        named = rows.withColumnRenamed("digest", name)
        assert line_templates.drop_recurring_lines(named).where(f"`{name}` = 'x'").count() == 3
        assert decontamination.drop_contaminated(named, rows.select(rows.doc_id.alias("item_id"), "text").limit(0)).columns == named.columns


def test_rows_of_numbers_are_compared_with_their_values(docs):
    rng = random.Random(4)
    tables = [(i, "\n".join(" ".join(str(rng.randint(0, 10 ** 6)) for _ in range(9)) for _ in range(5))) for i in range(6)]
    assert kept(docs, tables) == dict(tables)
    assert kept(docs, [*tables, (9, tables[2][1])]) == dict(tables)


def test_short_lines_are_judged_by_their_share_of_documents(docs):
    rows = [(i, f"{prose(i)}\n}}\n* * *" + "\nYes." * (12 if i == 3 else i == 4) + "\nAll rights reserved." * (i % 2)) for i in range(40)]
    got = kept(docs, rows, share_short=0.4)
    assert got == {i: t if i < 2 else t.replace("\nAll rights reserved.", "") for i, t in rows}
    assert kept(docs, rows, share_short=0.6) == dict(rows)


def test_a_passage_of_short_lines_recurs_as_a_whole(docs):
    words = prose(5, 61).split()
    poem = [" ".join(words[i:i + 4]) for i in range(0, 60, 4)] + words[60:]
    rows = [(i, "\n".join([prose(10 + i), f"one{i}", "", *poem[:7], "", *poem[7:], f"two {i}", prose(20 + i)])) for i in range(3)]
    got = kept(docs, rows)
    assert got[0] == rows[0][1]
    assert all(got[i] == "\n".join([prose(10 + i), f"one{i}", "", "", f"two {i}", prose(20 + i)]) for i in (1, 2))


def test_fields_may_stand_anywhere_in_a_line(docs):
    names, parts = ["Ann", "Bo", "Cy", "Ann", "Di"], ["sport", "music", "sport", "art", "food"]
    lines = ["this long piece was written for you by {} in our {} section today", "{} wrote this piece for the good people of {} late last night",
             "posted today by {} in {} news", "the next train to the old {}  {} will leave in ten minutes"]
    rows = [(i, "\n".join([prose(i), *(x.format(a, b) for x in lines), prose(30 + i)])) for i, (a, b) in enumerate(zip(names, parts))]
    assert kept(docs, rows, least_short=5) == {i: t if not i else f"{prose(i)}\n{prose(30 + i)}" for i, t in rows}
    parsed = line_templates.parse_lines(docs(rows + [(50 + i, f"the next train to the old {i * 'a'} b will leave in ten minutes") for i in range(1, 50)]))
    together, apart = ({r.key: set(r.templates) for r in line_templates.line_templates(parsed, n).collect()} for n in (100, 1))
    assert together == apart and together


def test_a_filter_before_a_join_loses_no_match(spark):
    table = spark.range(0, 30_000, 3).select((F.col("id") * 7919 - 5).alias("k"))
    rows = spark.range(30_000).select("id", F.lit(None).cast("long").alias("a"), (F.col("id") * 7919 - 5).alias("b"))
    for bits, most in ((1 << 24, 10_100), (1 << 15, 20_000)):
        left = may_match(rows, [F.col("a"), F.col("b")], table, "k", bits)
        assert left.columns == rows.columns and left.where("id % 3 = 0").count() == 10_000 <= left.count() <= most
    assert may_match(rows, [F.col("b")], table.limit(0), "k").count() == 0


def test_shards_do_not_change_what_is_found(spark, docs):
    """Equal to scoring every item against every passage, in one shard or many."""
    items = [(i, prose(i % 25, 20 + i % 7) + f" only{i}") for i in range(40)]
    rows = docs([(i, f"{prose(300 + i, 30)} {items[i][1] if i % 3 else prose(i, 9)} {prose(400 + i, 50)}") for i in range(40)] + ODD)
    table = spark.createDataFrame(items, "item_id long, text string")
    one, some, many = (sorted(map(tuple, decontamination.find_contamination(rows, table, threshold=0.3, overlap=0.5, **options).collect()))
                       for options in ({}, {"items_in_shard": 9}, {"items_in_shard": 3, "shards_in_scan": 2}))
    assert one == some == many and {(i, i) for i in range(40) if i % 3} <= {(d, i) for d, i, *_ in one}

    words = {i: decontamination.WORD.findall(t) for i, t in items}
    mean, longest = sum(map(len, words.values())) / len(words), max(map(len, words.values()))
    held_by = Counter(w for item in words.values() for w in set(item))

    def weights(item):
        return {w: math.log1p((len(items) - held_by[w] + 0.5) / (held_by[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean))
                for w, n in Counter(item).items()}

    expected = {}
    for row in rows.where("doc_id IS NOT NULL AND digest = 'x' AND length(text) < 9999").collect():
        text = decontamination.WORD.findall(row.text.lower())
        for i, item in words.items():
            weight = weights(item)
            for at in range(0, len(text), longest):
                passage = text[at:at + 2 * longest]
                score = sum(weight[w] for w in weight.keys() & set(passage)) / sum(weight.values())
                runs, there = ({tuple(x[k:k + 5]) for k in range(len(x) - 4)} for x in (item, passage))
                if score >= 0.3 and len(runs & there) >= 0.5 * len(runs):
                    expected[row.doc_id, i] = max(score, expected.get((row.doc_id, i), 0))
    assert {(d, i): s for d, i, s, *_ in one} == pytest.approx(expected)
