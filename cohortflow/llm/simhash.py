"""Near-duplicates by SimHash, searched with vantage-point trees.

Fingerprints have 64 bits.  Two that differ in at most ``distance`` bits agree wholly in some of
their blocks, whichever bits differ; fingerprints that agree there meet in one shard.  Within a
shard a vantage-point tree splits them by their distance to a vantage point, and a query enters
only the branches that its ball overlaps by the triangle inequality.  A found fingerprint leaves
the tree at once, so a dense group costs its members, not its pairs, and gives only the links
that hold it together.

(Vantage points alone can't make the shards: distances between unrelated fingerprints crowd
around 32, so a ball of radius 4 overlaps both sides of most splits.)

Missing, empty and blank texts have no words and fingerprint zero; they are linked like others.
Shorter texts than a shingle are hashed whole.  Equal fingerprints are one node, so repeated rows and
copies cost nothing.  Rows without a ``doc_id`` get the component of their text.  An empty table
gives no rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import blocks, look_up, read, saved, texts
from cohortflow.llm.components import connected_components

BITS = 64


def fingerprint(text: str, shingle: int) -> int:
    """A bit is set if it is set in over half of the hashes of all runs of ``shingle`` words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(shingle, len(words)) - 1:]
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(ends))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long)."""
    def hashed(batches):
        for batch in batches:
            for part, values in blocks(batch):
                prints = np.fromiter((fingerprint(t, shingle) for t in values), np.uint64, len(values))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(hashed, "doc_id long, fingerprint long")


class VantageTree:
    """Fingerprints (``uint64``) that can be taken out by distance to a query."""

    LEAF = 256

    def __init__(self, points: np.ndarray):
        self.leaf, self.size = None, len(points)
        if len(points) > self.LEAF:
            self.vantage = points[len(points) // 2]
            away = np.bitwise_count(points ^ self.vantage)
            self.radius = int(np.partition(away, len(away) // 2)[len(away) // 2])
            inside = away < self.radius
            if 0 < inside.sum() < len(points):
                self.inside, self.outside = VantageTree(points[inside]), VantageTree(points[~inside])
                return
        self.leaf = points

    def take(self, query: np.uint64, distance: int) -> np.ndarray:
        """Remove and return the points within ``distance`` of ``query``."""
        if self.leaf is not None:
            near = np.bitwise_count(self.leaf ^ query) <= distance
            found = self.leaf[near]
            if len(found):
                self.leaf = self.leaf[~near]
        else:
            away = int(np.bitwise_count(query ^ self.vantage))
            found = np.concatenate([
                *([self.inside.take(query, distance)] if self.inside.size and away - distance < self.radius else []),
                *([self.outside.take(query, distance)] if self.outside.size and away + distance >= self.radius else []),
                np.zeros(0, np.uint64)])
        self.size -= len(found)
        return found


def spanning_links(points: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links ``(point, first point of its group)`` that join all groups of distinct ``points``
    connected by steps of at most ``distance`` bits."""
    if len(points) <= 64:
        near = np.bitwise_count(points[:, None] ^ points[None, :]) <= distance
        if near.sum() == len(points):
            return []
    tree, links = VantageTree(points), []
    for first in points:
        if not (waiting := tree.take(first, 0).tolist()):
            continue
        while waiting:
            found = tree.take(np.uint64(waiting.pop()), distance).tolist()
            links += [(p, int(first)) for p in found]
            waiting += found
    return links


def shard_masks(count: int, distance: int, in_shard: int = 2000) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under at least one: all ways
    to leave out ``distance`` blocks, with enough blocks for shards of about ``in_shard``."""
    for parts in range(distance + 1, distance + 6):
        cuts = [BITS * i // parts for i in range(parts + 1)]
        if count >> (BITS * (parts - distance) // parts) <= in_shard:
            break
    each = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:])]
    return [sum(kept) for kept in combinations(each, parts - distance)]


def link_fingerprints(nodes: DataFrame, distance: int, count: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``nodes`` (distinct ``fingerprint``) within ``distance``."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(count, distance)]
    shards = F.explode(F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed))))
    dealt = nodes.select("fingerprint", shards.alias("s")).select("fingerprint", "s.part", "s.bits")

    def search(batches):
        part, bits, points = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(starts):
            pairs = [x for a, b in zip(starts[:-1], starts[1:]) if b - a > 1 for x in spanning_links(points[a:b], distance)]
            table = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])

        for batch in batches:
            part = np.concatenate([part, batch.column("part").to_numpy()])
            bits = np.concatenate([bits, batch.column("bits").to_numpy()])
            points = np.concatenate([points, batch.column("fingerprint").to_numpy().view(np.uint64)])
            starts = np.concatenate([[0], np.flatnonzero((np.diff(part) != 0) | (np.diff(bits) != 0)) + 1])
            yield links(starts.tolist())
            last = starts[-1]  # the last shard may go on in the next batch
            part, bits, points = part[last:], bits[last:], points[last:]
        yield links([0, len(points)])

    return dealt.repartition("part", "bits").sortWithinPartitions("part", "bits").mapInArrow(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents whose fingerprints are connected by steps of at
    most ``distance`` bits share the smallest ``doc_id`` among them."""
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"), F.count("*").alias("size")), "nodes")
    count, total = nodes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    roots = connected_components(link_fingerprints(nodes, distance, count))
    nodes = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = nodes.groupBy("root").agg(F.min("low").alias("component_id"))
    nodes = nodes.select("fingerprint", "size", "root").join(lowest, "root").select("fingerprint", "size", "component_id")
    return look_up(prints, nodes, "fingerprint", "size", total, "doc_id").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without the near-duplicates: of each group the smallest ``doc_id`` stays.  Rows without
    a ``doc_id`` stay, and where rows share one, all stay unless all are near-duplicates."""
    groups = near_duplicate_groups(docs, shingle, distance).groupBy("doc_id")
    copies = groups.agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table, with fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(read(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
