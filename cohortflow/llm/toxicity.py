"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: case, accents, letters of other scripts that look Latin, and digits or signs
that stand for letters.  An Aho-Corasick automaton then finds all terms of the lexicon at word
starts in one pass.  A match inside an exception phrase doesn't count.  The sum of weights, alone and
in relation to the number of words, gives the score.

The lexicon is learned: of the words and word beginnings in labelled documents, those stay that are in
toxic ones far more often than chance allows.  Labels come from a bounded sample; all texts are
scored as a whole.  Missing and empty texts get the score of a text without matches.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import blocks, read, saved, texts
from cohortflow.llm.labelled import fit_logistic, sample_labels

# Cyrillic and Greek letters, and the Latin letters they look like.
LOOKALIKES = str.maketrans("авеікмнорстухѕјԁԛԝһɡαβεικνορτυχ", "abeikmhopctyxsjdqwhgabeiknoptux")
# Digits and signs, and the letters they stand for.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


class Folded(dict):
    """What each character is folded to: letters and their marks stay, invisible characters go, and all
    others separate words.  Filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        kind = unicodedata.category(char)
        invisible = kind in ("Cf", "Me") or 0xFE00 <= code <= 0xFE0F or 0xE0100 <= code <= 0xE01EF
        self[code] = STAND_INS.get(char, "" if invisible else char if kind[0] in "LM" else " ")
        return self[code]


FOLDED = Folded()
ACCENTS = re.compile("[̀-ͯ​-‍­]+")
# Phrases in which a word of abuse is none.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "soap scum")
SHORTEST, BEGINNINGS, LONGEST = 3, (4, 5, 6), 30


def fold(text: str) -> str:
    """Lower-case Latin letters and single separators, with a space at each end."""
    text = text.lower()
    if not text.isascii():
        text = ACCENTS.sub("", unicodedata.normalize("NFKD", text)).translate(LOOKALIKES)
    return f" {text.translate(FOLDED)} "


def _terms(text: str) -> set[str]:
    words = {w for w in fold(text).split() if len(w) >= SHORTEST}
    return {w for w in words if len(w) <= LONGEST} | {w[:n] for w in words for n in BEGINNINGS if len(w) > n}


def one_of_each_copy(labelled: DataFrame) -> DataFrame:
    """Keep one of the rows ``(text, label)`` that share the smallest hash of their runs of three words.
    Copies and most near copies do; they are one example, not many."""
    def sketch(batches):
        for batch in batches:
            for part, values in blocks(batch):
                words = [t.encode("utf-8", "replace").split() for t in values]
                least = [min(map(zlib.crc32, map(b" ".join, zip(w, w[1:], w[2:]))), default=zlib.crc32(b" ".join(w))) for w in words]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("text", "label")), pa.array(least, pa.int64())], ["text", "label", "sketch"])

    rows = labelled.select("text", "label").mapInArrow(sketch, "text string, label int, sketch long")
    return rows.groupBy("sketch", "label").agg(F.min("text").alias("text")).select("text", "label")


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms with weights from ``(text, label)``: the log of how much likelier a toxic document is to
    hold the term.  What reaches the driver is bounded by the sample of labels."""
    def count(batches):
        for batch in batches:
            label = batch.column("label").to_pylist()
            at = 0
            for _, values in blocks(batch):
                toxic, clean = Counter(), Counter()
                for text in values:
                    (toxic if label[at] else clean).update(_terms(text))
                    at += 1
                names = list(toxic.keys() | clean.keys())
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[t] for t in names], pa.int64()),
                                                  pa.array([clean[t] for t in names], pa.int64())], ["term", "toxic", "clean"])

    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    terms = labelled.select("text", "label").mapInArrow(count, "term string, toxic long, clean long")
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where("t >= 3")
    found = terms.where(F.col("t") * clean > 3 * F.col("c") * toxic).collect()
    share = toxic / (toxic + clean)

    def evidence(t, c):  # twice the log-likelihood ratio of the counts against the common share
        return 2 * (t * np.log(t / (t + c) / share) + (c * np.log(c / (t + c) / (1 - share)) if c else 0))

    chance = 2 * np.log(1000 + 100 * (toxic + clean))  # so many different terms are about to be tested
    lexicon: dict[str, float] = {}
    for r in sorted(found, key=lambda r: (-evidence(r.t, r.c), -len(r.term), r.term)):
        known = any(r.term[:n] in lexicon for n in range(SHORTEST, len(r.term))) or any(k.startswith(r.term) for k in lexicon)
        if evidence(r.t, r.c) >= chance and not known:
            lexicon[r.term] = float(np.log((r.t + 0.5) / (toxic + 1)) - np.log((r.c + 0.5) / (clean + 1)))
    return lexicon


class Matcher:
    def __init__(self, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.automaton = ahocorasick.Automaton()
        for phrase in exceptions:
            self.automaton.add_word(fold(phrase)[:-1], (0.0, len(phrase)))
        for term, weight in lexicon.items():
            self.automaton.add_word(f" {term}", (weight, len(term)))
        self.automaton.make_automaton()

    def measure(self, text: str) -> tuple[float, float]:
        """The logs of the weight found, and of the weight in a thousand words."""
        if not len(self.automaton):
            return 0.0, 0.0
        folded, found, excused = fold(text), [], {}  # excused: how far an exception phrase reaches from a place in it
        for end, (weight, size) in self.automaton.iter(folded):
            if weight:
                found.append((end - size, end, weight))
            else:
                excused.update((at, max(end, excused.get(at, 0))) for at in range(end - size, end))
        total = sum(w for a, b, w in found if excused.get(a, 0) < b)
        return float(np.log1p(total)), float(np.log1p(1000 * total / len(folded.split()))) if total else 0.0


def measure_texts(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Replace ``text`` by what the lexicon finds: ``total`` and ``density``."""
    others = [c for c in rows.columns if c != "text"]

    def measure(batches):
        matcher = Matcher(lexicon)
        for batch in batches:
            for part, values in blocks(batch):
                found = np.array([matcher.measure(t) for t in values]).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                                 [*others, "total", "density"])

    kept = ", ".join(f"{n} {t}" for n, t in rows.dtypes if n != "text")
    return rows.mapInArrow(measure, f"{kept}, total double, density double")


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 10_000) -> DataFrame:
    """``doc_id, score, predicted`` for all of ``docs``, learned from ``labels`` (``doc_id, toxic``), of which
    at most about ``most_labelled`` are used."""
    known = F.broadcast(sample_labels(labels, "toxic", most_labelled))
    labelled = texts(docs).join(known, "doc_id").select("text", "label")
    lexicon = learn_lexicon(saved(one_of_each_copy(labelled), "examples"))
    seen = np.array(measure_texts(labelled, lexicon).select("total", "density", "label").collect(), float).reshape(-1, 3)
    start, *slopes = fit_logistic(seen[:, :2], seen[:, 2]).tolist()
    score = 1 / (1 + F.exp(-(F.lit(start) + F.lit(slopes[0]) * F.col("total") + F.lit(slopes[1]) * F.col("density"))))
    scored = measure_texts(texts(docs), lexicon).select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, fixed by checksum, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the whole documents table; the labels of held-out documents aren't used."""
    labels = read(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(read(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
