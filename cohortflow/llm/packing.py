"""Pack documents into fixed-length training sequences by length patterns.

How well documents can be packed depends only on how many there are of each length.  So the
driver sees one count per length, whatever the size of the corpus: it enumerates patterns of
two or three lengths that fill a sequence exactly, fits how often to repeat each by
non-negative least squares, rounds down, and packs what is left by best fit, longest first.
The plan is a list of patterns with repeat counts; documents then take their places by their
rank among those of equal length, which needs no group in one task.

Missing and empty texts hold only the end id and are packed like others.  Repeated rows are each
packed.  An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.common import blocks, read, saved, texts
from cohortflow.llm.tokens import encoder, vocabulary


def enumerate_patterns(counts: np.ndarray, most: int) -> np.ndarray:
    """Rows of three lengths (0: none) that add up to a sequence, of lengths that occur.  Beyond
    about ``most`` patterns, the shortest length of a triple is taken from evenly spaced ones."""
    width = len(counts) - 1
    there = np.flatnonzero(counts)
    there = there[(there > 0) & (there < width)]
    pairs = there[(there * 2 <= width) & (counts[width - there] > 0)]
    found = [np.stack([np.zeros_like(pairs), pairs, width - pairs], 1)]
    shortest = there[there * 3 <= width]
    step = 1 + len(shortest) * len(there) // (4 * most)
    for a in shortest[::step]:
        b = there[(there >= a) & (there * 2 <= width - a)]
        b = b[counts[width - a - b] > 0]
        found.append(np.stack([np.full_like(b, a), b, width - a - b], 1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to repeat each pattern: least squares against ``counts`` under x >= 0, by
    multiplicative updates, scaled and rounded down so that no length is used up twice."""
    if not len(patterns):
        return np.zeros(0, np.int64)
    target = counts.astype(float)
    target[0] = 0
    real = patterns > 0

    def used(x):
        return np.bincount(patterns.ravel(), np.where(real, x[:, None], 0).ravel(), len(counts))

    def back(y):
        return np.where(real, y[patterns], 0).sum(1)

    x, wanted = np.full(len(patterns), target.sum() / len(patterns) / 3), back(target)
    for _ in range(rounds):
        x *= wanted / np.maximum(back(used(x)), 1e-12)
    share = np.minimum(1, target / np.maximum(used(x), 1e-12))
    return np.floor(x * np.where(real, share[patterns], 1).min(1) * (1 - 1e-9)).astype(np.int64)


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, on whole groups of equal sequences: ``(lengths, sequences)``."""
    width, free, holes = len(counts) - 1, defaultdict(list), 0
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = holes >> length
            space = length + (room & -room).bit_length() - 1 if room else width
            pattern, there = free[space].pop() if room else ((), left)
            if room and not free[space]:
                holes &= ~(1 << space)
            fit = space // length
            for copies, sequences in ((fit, min(there, left // fit)), (left % fit, int(there > left // fit and left % fit > 0))):
                if sequences:
                    rest = space - copies * length
                    free[rest].append((pattern + (length,) * copies, sequences))
                    holes |= (rest > 0) << rest
                    left -= copies * sequences
                    there -= sequences
            if room and there:
                free[space].append((pattern, there))
                holes |= 1 << space
    return [group for groups in free.values() for group in groups]


def plan_sequences(counts: np.ndarray, most_patterns: int = 40_000) -> np.ndarray:
    """Places for all documents, given how many have each length (index) up to the sequence length.

    Rows ``(length, first rank, first sequence, offset)``, sorted: the documents of a length from
    this rank on go to successive sequences at that offset, until the next row's rank."""
    patterns = enumerate_patterns(counts, most_patterns)
    repeats = fit_repeats(patterns, counts)
    groups = [(tuple(p[p > 0].tolist()), n) for p, n in zip(patterns[repeats > 0], repeats[repeats > 0].tolist())]
    rest = counts.copy()
    for lengths, n in groups:
        for length in lengths:
            rest[length] -= n
    places, taken, sequence = [], defaultdict(int), 0
    for lengths, n in groups + best_fit(rest):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, width: int, vocabulary_text: str, spaces: str, end: int = 0) -> DataFrame:
    """Encode every text and cut it into pieces of at most ``width`` ids:
    ``doc_id, piece, start, length, ids_crc32``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text)

    def cut(batches):
        words = encoder(shared.value, spaces)
        for batch in batches:
            for part, values in blocks(batch):
                ids, bounds = words.encode(values, end)
                sizes = np.diff(bounds)
                pieces = -(-sizes // width)
                doc = np.repeat(np.arange(len(values)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(width, sizes[doc] - piece * width)
                first, ids = bounds[doc] + piece * width, ids.astype("<u4")
                crc = [zlib.crc32(ids[i:j]) for i, j in zip(first, first + length)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()),
                     pa.array(piece * width), pa.array(length), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, width: int, rows_in_window: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, piece, length`` and others), which
    should be a stored table, as it is read three times."""
    counts = np.zeros(width + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``width`` rows
        counts[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts))
    deals = 1 + int(counts.sum()) // rows_in_window
    dealt = pieces.withColumn("_deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(deals)))
    sizes = dealt.groupBy("length", "_deal").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_deal")) - F.col("count")
    sizes = sizes.select("length", "_deal", before.alias("_before"))
    order = Window.partitionBy("length", "_deal").orderBy("doc_id", "piece", *(c for c in ("ids_crc32",) if c in pieces.columns))
    ranked = dealt.withColumn("_rank", F.row_number().over(order) - 1).join(sizes, ["length", "_deal"])
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_rank")).alias("_rank"))

    def place(batches):
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            row = table[np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, "right") - 1]
            columns = [*batch.columns[:-1], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, width: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all texts of ``docs`` into sequences of at most ``width`` ids, one row for each piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = cut_pieces(docs, width, vocabulary("word_bpe_49k.json", tokenizer_dir), "dropped")
    return pack(saved(pieces, "pieces"), width)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole documents table."""
    return pack_documents(read(spark, root, "documents"))
