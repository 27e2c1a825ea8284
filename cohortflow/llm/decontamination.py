"""Find benchmark items in training documents.

The test items are indexed, and every passage of every document is a query: BM25 scores it against the
items, as a share of what an item scores against itself.  Items lie in blocks with the highest weight
of each term in the block, so a passage is scored in full only against blocks that can reach the
threshold.  What is found is checked word for word: a document is contaminated if it holds
most runs of five words of the question, and of the answer if the item has one.

A passage is as long as two of the longest item, and passages overlap by half, so an item lies wholly
within one.  Large benchmarks are indexed in shards, several of which are searched in one scan of the documents.
Passage length, mean length and rarity of words come from all items, so the shards don't change what is found.

Missing texts and items are empty; items without words match nothing.  Repeated rows are each
reported.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import blocks, read, saved, texts

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _runs(codes: list[int], size: int) -> set[tuple[int, ...]]:
    return set(zip(*(codes[i:] for i in range(size))))


class ItemIndex:
    """Items ``(item_id, question, answer)`` by term, in blocks of ``BLOCK`` items.  ``held_by`` tells how many of all
    ``count`` items have a word; ``mean`` and ``longest`` are the lengths of all items in words."""

    BLOCK = 8

    def __init__(self, items: list[tuple], run: int, held_by: dict[str, int], count: int, mean: float, longest: int):
        split = [(i, _words(q), _words(a)) for i, q, a in items]
        split = [(i, q, a) for i, q, a in split if q or a]
        self.ids = [i for i, *_ in split]
        vocabulary = sorted(set(chain.from_iterable(q + a for _, q, a in split)))
        self.code = {w: n for n, w in enumerate(vocabulary, 1)}  # 0: in no item
        parts = [([self.code[w] for w in q], [self.code[w] for w in a]) for _, q, a in split]
        # Parts shorter than a run are looked for as a whole.
        self.runs = [[(min(run, len(p)), _runs(p, min(run, len(p)))) if p else None for p in pair] for pair in parts]
        words = [np.unique(q + a, return_counts=True) for q, a in parts]
        self.span = longest
        frequency = np.array([0, *(held_by[w] for w in vocabulary)])
        rarity = np.log1p((count - frequency + 0.5) / (frequency + 0.5))
        self.terms, self.weights = [c for c, _ in words], []
        self.block_max = np.zeros((len(self.code) + 1, -(-len(split) // self.BLOCK)), np.float32)
        for i, (codes, counts) in enumerate(words):
            weight = rarity[codes] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * counts.sum() / mean))
            self.weights.append(weight / weight.sum())
            column = self.block_max[:, i // self.BLOCK]
            column[codes] = np.maximum(column[codes], self.weights[-1])

    def search(self, words: list[list[str]], threshold: float, overlap: float) -> list[tuple]:
        """``(text number, item, score, question overlap, answer overlap)`` for all found items.  Texts are given as ``words``."""
        if not self.ids:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        get = self.code.get
        codes = np.fromiter((get(w, 0) for w in chain.from_iterable(words)), np.int64, int(sizes.sum()))
        # Half passages: their terms, each once, and what they can add to a score in each block.
        halves = -(-sizes // self.span)
        first_half, first_word = np.cumsum(halves) - halves, np.cumsum(sizes) - sizes
        text = np.repeat(np.arange(len(words)), sizes)
        half = first_half[text] + (np.arange(len(codes)) - first_word[text]) // self.span
        pairs = np.unique((half * len(self.block_max) + codes)[codes > 0])
        if not len(pairs):
            return []
        half, term = np.divmod(pairs, len(self.block_max))
        there, starts = np.unique(half, return_index=True)
        bound = np.zeros((int(halves.sum()) + 1, self.block_max.shape[1]), np.float32)
        bound[there] = np.add.reduceat(self.block_max[term], starts)
        text_of = np.append(np.repeat(np.arange(len(words)), halves), -1)
        bound[:-1] += bound[1:] * (text_of[1:] == text_of[:-1])[:, None]
        best: dict[tuple[int, int], tuple] = {}
        for h, block in np.argwhere(bound[:-1] >= threshold - 1e-4).tolist():
            t = int(text_of[h])
            a = first_word[t] + (h - first_half[t]) * self.span
            passage = codes[a:min(a + 2 * self.span, first_word[t] + sizes[t])]
            held = np.zeros(len(self.block_max), bool)
            held[passage] = True
            for i in range(block * self.BLOCK, min((block + 1) * self.BLOCK, len(self.ids))):
                score = float(self.weights[i][held[self.terms[i]]].sum())
                if score >= threshold:
                    listed = passage.tolist()
                    shares = [len(p[1] & _runs(listed, p[0])) / len(p[1]) if p else None for p in self.runs[i]]
                    if all(s is None or s >= overlap for s in shares):
                        best[t, i] = max(best.get((t, i), (0.0,)), (score, *shares), key=lambda x: x[0])
        return [(t, self.ids[i], *found) for (t, i), found in best.items()]


def find_contamination(docs: DataFrame, items: DataFrame, question: str = "text", answer: str | None = None, run: int = 5,
                       overlap: float = 0.8, threshold: float = 0.6, items_in_shard: int = 1000, shards_in_scan: int = 8) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for each item that a document holds."""
    spark = docs.sparkSession
    items = items.select("item_id", items[question].alias("q"), (items[answer] if answer else F.lit(None).cast("string")).alias("a"))
    shards = max(1, -(-items.count() // items_in_shard))
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "q"), F.lit(shards)))

    def split(batches):
        for batch in batches:
            words = [_words(q) + _words(a) for q, a in zip(batch.column("q").to_pylist(), batch.column("a").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(map(len, words), pa.int64()), pa.array([sorted(set(w)) for w in words], pa.list_(pa.string()))],
                                             ["shard", "size", "words"])

    parsed = items.mapInArrow(split, "shard long, size long, words array<string>").where("size > 0")
    count, mean, longest = parsed.agg(F.count("*"), F.avg("size"), F.max("size")).first()
    held_by = saved(parsed.select("shard", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("items"), F.collect_set("shard").alias("shards")), "item_words")
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    for first in range(0, shards if count else 0, shards_in_scan):
        indexes = []
        for shard in range(first, min(first + shards_in_scan, shards)):
            part = items.where(F.col("shard") == shard).drop("shard").collect()  # about ``items_in_shard`` rows
            known = held_by.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("word", "items").collect()
            indexes.append(spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in part], run, dict(map(tuple, known)), count, mean, longest)))

        def search(batches, indexes=indexes):
            for batch in batches:
                for rows, values in blocks(batch):
                    words = [_words(t) for t in values]
                    hits = list(zip(*(hit for index in indexes for hit in index.value.search(words, threshold, overlap)))) or [[]] * 5
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").take(pa.array(hits[0], pa.int64())), pa.array(hits[1], pa.int64()), *(pa.array(h, pa.float64()) for h in hits[2:])],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.unionByName(texts(docs).mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold an item.  Each row is judged alone, whatever its ``doc_id``."""
    row = F.xxhash64("doc_id", "text")
    found = find_contamination(docs.select(row.alias("doc_id"), "text"), items, **options).select(F.col("doc_id").alias("_row")).distinct()
    return docs.join(found, row == F.col("_row"), "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of the benchmark table in the whole documents table.  Items are one text, without an
    answer of their own, so all of it is the question."""
    return find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
