"""Classify document quality from the text and from what its site is like.

A logistic model on the text's make-up gives each document a probability.  Sites are judged by the
documents they hold: the mean probability of a host is shrunk towards that of all documents, and the
mean of a path towards its host, by as much as the spread between sites allows.  A site with few
documents so says little, a large one much.  A document's own probability is left out of its
site's mean.  Both judgements are combined as log-odds.

Labels come from a bounded sample; all documents count in the site means.  Missing and empty texts are
judged like others.  Documents without a host or path share an unnamed one.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import blocks, look_up, read, saved
from cohortflow.llm.labelled import fit_logistic, sample_labels

FEATURES = ("letters", "capitals", "signs", "repeats", "distinct", "size")


def describe(values: list[str]) -> np.ndarray:
    """The make-up of each text: shares of letters, capitals and signs, of words that repeat the one
    before, of distinct words among up to as many as a page holds, and its size."""
    column = pa.array(values, pa.string())
    chars = np.maximum(1, pc.utf8_length(column).to_numpy(zero_copy_only=False))
    letters, capitals, signs = (pc.count_substring_regex(column, p).to_numpy(zero_copy_only=False) for p in (r"\pL", r"\p{Lu}", r"[^\pL\pN\s.,]"))
    repeats, distinct, words = np.zeros(len(values)), np.ones(len(values)), np.zeros(len(values))
    for i, text in enumerate(values):
        if all_words := text.split():
            words[i] = len(all_words)
            repeats[i] = sum(map(eq, all_words, all_words[1:])) / len(all_words)
            distinct[i] = np.mean([len(set(page)) / len(page) for page in (all_words[j:j + 500] for j in range(0, len(all_words), 500))])
    return np.column_stack([letters / chars, capitals / np.maximum(1, letters), signs / chars, repeats, distinct, np.log1p(words) / 10])


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(spread: float, chance: float, mean: float) -> float:
    """How many documents the prior is worth, from the spread of the site means beyond chance."""
    beyond = max(spread - chance, 1e-6)
    return float(np.clip(mean * (1 - mean) / beyond - 1, 1, 1e6))


def classify_quality(docs: DataFrame, labels: DataFrame, host: str, path: str, most_labelled: int = 20_000) -> DataFrame:
    """``doc_id, text_score, site_score, score, good`` for all of ``docs``, learned from ``labels``
    (``doc_id, quality``), of which at most about ``most_labelled`` are used."""
    name = F.coalesce(docs[host].cast("string"), F.lit(""))
    site = F.to_json(F.array(name, F.coalesce(docs[path].cast("string"), F.lit(""))))
    rows = docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"), name.alias("host"), site.alias("site"))

    def measure(batches):
        for batch in batches:
            for part, values in blocks(batch):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "host", "site")), *map(pa.array, describe(values).T)],
                                                 ["doc_id", "host", "site", *FEATURES])

    measured = rows.mapInArrow(measure, "doc_id long, host string, site string, " + ", ".join(f"{f} double" for f in FEATURES))
    measured = saved(measured, "text_make_up")
    known = measured.join(F.broadcast(sample_labels(labels, "quality", most_labelled)), "doc_id").select(*FEATURES, "label")
    known = np.array(known.collect(), float).reshape(-1, len(FEATURES) + 1)
    start, *slopes = fit_logistic(known[:, :-1], known[:, -1]).tolist()
    odds = sum((F.col(f) * w for f, w in zip(FEATURES, slopes)), F.lit(start))
    scored = measured.select("doc_id", "host", "site", (1 / (1 + F.exp(-odds))).alias("text_score"))

    sites = saved(scored.groupBy("host", "site").agg(F.count("*").alias("n"), F.sum("text_score").alias("good")), "sites")
    hosts = sites.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    both = sites.join(hosts, "host")
    total, good, n_hosts = hosts.agg(F.sum("host_n"), F.sum("host_good"), F.count("*")).first()
    if not total:
        return scored.select("doc_id", "text_score", F.lit(0.0).alias("site_score"), F.lit(0.0).alias("score"), F.lit(True).alias("good"))
    mean = good / total
    mean_of = {"host": F.col("host_good") / F.col("host_n"), "site": F.col("good") / F.col("n")}
    between_hosts = hosts.agg(F.sum(F.col("host_n") * (mean_of["host"] - mean) ** 2)).first()[0] / total
    n_sites, between_sites = both.agg(F.count("*"), F.sum(F.col("n") * (mean_of["site"] - mean_of["host"]) ** 2)).first()
    chance = mean * (1 - mean) / total
    host_prior = _strength(between_hosts, chance * n_hosts, mean)
    site_prior = _strength(between_sites / total, chance * (n_sites - n_hosts), mean)

    found = look_up(scored, both.select("site", "n", "good", "host_n", "host_good"), "site", "n", total, "doc_id")
    own = F.col("text_score")
    of_host = (F.col("host_good") - own + host_prior * mean) / (F.col("host_n") - 1 + host_prior)
    of_site = (F.col("good") - own + site_prior * of_host) / (F.col("n") - 1 + site_prior)
    score = 1 / (1 + F.exp(-(_logit(own) + _logit(of_site) - _logit(F.lit(mean)))))
    return found.select("doc_id", "text_score", of_site.alias("site_score"), score.alias("score")).withColumn("good", F.col("score") >= 0.5)


def drop_low_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` without those judged poor.  Rows without a ``doc_id`` stay, and where rows share one, all stay
    unless all are poor."""
    poor = classify_quality(docs, labels, host, path).groupBy("doc_id").agg(F.bool_or("good").alias("good")).where("NOT good")
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge the whole documents table.  It names no address: the source serves as host, and the
    source's part in one language as path."""
    return classify_quality(read(spark, root, "documents"), read(spark, root, "labels"), "source", "lang")
