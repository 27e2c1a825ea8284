"""Drop lines that recur across documents, even where fields in them vary.

Lines are grouped like log messages, by their number of words and their first or last words.  In each
group it is counted how many different lines have a word at a place.  Words rarer than the others of
their line are fields and are left open, and so are words with digits.  Lines that then agree have the same
template.  Most of a template's words must be fixed: a line with more digits than that, such as a row
of a table, is compared with its real values.

A template that recurs in several documents stays in the one with the smallest ``doc_id`` and is
dropped from all others.  Short lines recur by chance, so they must be in a certain share of all
documents, and those without letters or digits stay.  Consecutive short lines that together have
``STRETCH`` words are judged like a long line.

A document loses only its recurring lines.  It is dropped whole if all that is left are short lines that other
documents have as well, or nothing.  Missing texts stay missing, and blank lines stay.  Rows equal in ``doc_id`` and text count as one document; rows
without a ``doc_id`` are left as they are.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import blocks, discard, look_up, may_match, once, read, saved, texts

VARIABLE = re.compile(r"\S*\d\S*")
SHORT, STRETCH = 8, 16
LEAST_FIXED = 4
OPEN = zlib.crc32(b"<*>") - (1 << 31)
TELLING = r"[\p{L}\p{N}]"
UNIT = "line int, count int, short boolean, key long, ends array<long>, words array<int>"


def _hash(data: bytes | str, seed: int = 0) -> int:
    h = xxhash.xxh64_intdigest(data, seed)
    return h - (1 << 64) if h >> 63 else h


def most_open(words: int) -> int:
    """How many of a template's words may be open: a third, if ``LEAST_FIXED`` others are left."""
    return max(0, min(words // 3, words - LEAST_FIXED))


def line_units(text: str) -> Iterator[tuple]:
    """What can recur in ``text``, as ``UNIT``: its lines, and stretches of ``count`` short ones.  ``ends`` are hashes
    of a line's first and last words, and ``words`` those of all words; lines without fields have none."""
    run: deque[tuple[int, str]] = deque()  # the last short lines: words with letters or digits, and text
    total = 0

    def stretch():
        return n + 1 - len(run), len(run), False, _hash("\n".join(t for _, t in run if t), 1), None, None

    for n, line in enumerate(text.split("\n")):
        words = line.split()
        if len(words) >= SHORT:
            run.clear()
            total = 0
        else:
            telling = sum(any(map(str.isalnum, w)) for w in words)
            if run or telling:
                run.append((telling, " ".join(words)))
                total += telling
            if not telling:
                continue
            while total - run[0][0] >= STRETCH or not run[0][0]:
                if run[0][0]:
                    yield stretch()
                total -= run.popleft()[0]
            if total >= STRETCH:
                yield stretch()
        plain = " ".join(words)
        masked = VARIABLE.sub("<*>", plain) if any(map(str.isdigit, plain)) else plain
        short = len(words) < SHORT
        if masked != plain and masked.split(" ").count("<*>") > most_open(len(words)):
            yield n, 1, short, _hash(plain, 2), None, None
        elif not most_open(len(words)):
            yield n, 1, short, _hash(masked), None, None
        else:
            hashes = [zlib.crc32(w) - (1 << 31) for w in masked.encode("utf-8", "replace").split(b" ")]
            edge = 2 if short else 3
            ends = [_hash(np.array([len(words), *part], np.int64).tobytes(), seed) for seed, part in enumerate((hashes[:edge], hashes[-edge:]))]
            yield n, 1, short, _hash(masked), ends, hashes


def parse_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash`` and the fields of ``UNIT`` for all that can recur."""
    schema = pa.schema([("line", pa.int32()), ("count", pa.int32()), ("short", pa.bool_()), ("key", pa.int64()),
                        ("ends", pa.list_(pa.int64())), ("words", pa.list_(pa.int32()))])

    def parse(batches):
        for batch in batches:
            for part, values in blocks(batch):
                rows = [(i, *unit) for i, text in enumerate(values) for unit in line_units(text)]
                doc, *columns = zip(*rows) if rows else [[]] * 7
                doc = pa.array(doc, pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(doc), part.column("text_hash").take(doc),
                                                  *(pa.array(c, f.type) for c, f in zip(columns, schema))], ["doc_id", "text_hash", *schema.names])

    rows = texts(docs).where("doc_id IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))
    return rows.mapInArrow(parse, f"doc_id long, text_hash long, {UNIT}")


def open_fields(words: list[int], counts: list[int]) -> list[int]:
    """Hashes of the templates a line may have: its rarest words are open, up to each level of ``counts``."""
    most, keys = most_open(len(words)), []
    for level in sorted(set(counts))[1:]:
        opened = [OPEN if n < level else w for w, n in zip(words, counts)]
        if opened.count(OPEN) > most:
            break
        keys.append(_hash(np.array(opened, np.int64).tobytes(), 3))
    return keys


def _templates_in_groups(batches):
    """``open_fields`` for lines sorted by group; a group's lines have the same number of words."""
    def find(rows):
        groups = np.stack([rows.column(c).to_numpy(zero_copy_only=False) for c in ("side", "end")])
        cuts = [0, *(np.flatnonzero((groups[:, 1:] != groups[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]
        keys = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            words = rows.column("words").slice(a, b - a).combine_chunks().flatten().to_numpy().reshape(b - a, -1)
            if b - a <= 32:
                counts = (words[:, None] == words[None]).sum(axis=1)
            else:
                counts = np.stack([n[at] for _, at, n in (np.unique(c, return_inverse=True, return_counts=True) for c in words.T)], axis=1)
            keys += map(open_fields, words.tolist(), counts.tolist())
        return pa.RecordBatch.from_arrays([*(rows.column(c).combine_chunks() for c in ("key", "n")), pa.array(keys, pa.list_(pa.int64()))], ["key", "n", "templates"])

    waiting = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(c)[-1].as_py() for c in ("side", "end")]
        begins = int(np.argmax((batch.column("side").to_numpy() == last[0]) & (batch.column("end").to_numpy() == last[1])))
        if waiting and (begins or [waiting[-1].column(c)[-1].as_py() for c in ("side", "end")] != last):
            yield find(pa.Table.from_batches([*waiting, batch.slice(0, begins)]))
            waiting = []
        elif begins:
            yield find(pa.Table.from_batches([batch.slice(0, begins)]))
        waiting.append(batch.slice(begins))
    if waiting:
        yield find(pa.Table.from_batches(waiting))


def line_templates(lines: DataFrame, together: int = 100_000) -> DataFrame:
    """``key, n, templates`` for the lines with fields: how often the line occurs, and its templates.

    A group of up to ``together`` different lines is counted in one place, a larger one word by word."""
    at = ["doc_id", "text_hash", "line"]
    lines = lines.where("words IS NOT NULL")
    groups = lines.groupBy("key").agg(F.first("ends").alias("ends")).select(F.posexplode("ends").alias("side", "end"))
    alike = saved(groups.groupBy("side", "end").agg(F.count("*").alias("lines")).where("lines > 1"), "alike")
    lines = saved(may_match(lines, [F.col("ends")[0], F.col("ends")[1]], alike, "end"), "likely")  # words are shuffled only for these
    different = lines.groupBy("key").agg(F.min(F.struct(*at)).alias("at"), F.first("ends").alias("ends"), F.count("*").alias("n"))
    different = different.select("key", "n", "at.*", F.posexplode("ends").alias("side", "end"))
    members = different.join(alike, ["side", "end"]).join(lines.select(*at, "key", "words"), [*at, "key"])
    members = saved(members.select("key", "n", "side", "end", "lines", "words").dropDuplicates(["key", "side"]), "alike_lines")
    result = "key long, n long, templates array<long>"
    small = members.where(F.col("lines") <= together).select("key", "n", "side", "end", "words")
    found = small.repartition("side", "end").sortWithinPartitions("side", "end").mapInArrow(_templates_in_groups, result)

    large = members.where(F.col("lines") > together)
    total = large.agg(F.sum(F.size("words"))).first()[0]
    if total:
        placed = large.select("key", "n", "side", "end", F.posexplode("words").alias("place", "word"))
        placed = placed.withColumn("spot", F.xxhash64("side", "end", "place", "word")).drop("end")
        spots = placed.groupBy("spot").agg(F.count("*").alias("lines")).where("lines > 1")
        counted = look_up(placed, spots, "spot", "lines", total, "key").groupBy("key", "n", "side").agg(
            F.array_sort(F.collect_list(F.struct("place", "word", F.coalesce("lines", F.lit(1)).alias("lines")))).alias("words"))

        def leave_open(batches):
            for batch in batches:
                keys = [open_fields([w["word"] for w in line], [w["lines"] for w in line]) for line in batch.column("words").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array(keys, pa.list_(pa.int64()))], ["key", "n", "templates"])

        found = found.unionByName(counted.mapInArrow(leave_open, result))
    found = found.where(F.size("templates") > 0).groupBy("key", "n").agg(F.array_distinct(F.flatten(F.collect_list("templates"))).alias("templates"))
    found = saved(found, "fields")
    discard(members, alike, lines)
    return found


def recurring_lines(docs: DataFrame, least: int = 2, least_short: int = 10, share_short: float = 0.005) -> DataFrame:
    """``doc_id, text_hash, lines, known``: for each document the numbers of its lines to drop, and of all lines that
    an earlier document has.  A template recurs from ``least`` documents on, a short line from ``least_short`` that are
    also ``share_short`` of all."""
    lines = saved(parse_lines(docs), "lines")
    fields = line_templates(lines)
    units = lines.select("doc_id", "text_hash", "line", "count", "short", "key")
    known = look_up(units, fields, "key", "n", lines.count(), "line").drop("n")
    paths = saved(known.withColumn("key", F.explode(F.concat(F.array("key"), F.coalesce("templates", F.array().cast("array<long>"))))).drop("templates"), "paths")
    discard(lines, fields)
    enough = max(least_short, share_short * docs.select("doc_id").distinct().count())
    templates = paths.groupBy("key", "doc_id").agg(F.count("*").alias("n"), F.max("short").alias("short")).groupBy("key").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("documents"), F.sum("n").alias("n"), F.max("short").alias("short"))
    templates = templates.where("documents > 1").withColumn("recurs", F.col("documents") >= F.when(F.col("short"), enough).otherwise(least))
    templates = saved(templates.select("key", "first", "n", "recurs"), "templates")
    total = templates.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = look_up(paths, templates, "key", "n", total, "line").where("first < doc_id")
    spans = found.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("line", "count", "recurs")).alias("spans"))
    numbers = lambda spans: F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s.line, s.line + s["count"] - 1))))
    return spans.select("doc_id", "text_hash", numbers(F.filter("spans", lambda s: s.recurs)).alias("lines"), numbers(F.col("spans")).alias("known")).where(F.size("lines") > 0)


def drop_recurring_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without recurring lines, and without documents that hold nothing else of their own.  A column
    ``n_chars`` is brought up to date."""
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), docs["doc_id"].alias("id"), F.xxhash64(text).alias("hash"))
    drops = recurring_lines(docs, **options)
    rows = rows.join(drops, (F.col("id") == F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left").select("doc", "lines", "known")

    def others(lines, numbers):
        return F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)

    lines = F.split("doc.text", "\n")
    own = once(lines, lambda x: F.exists(others(x, F.col("known")), lambda i: x[i].rlike(TELLING)))
    rows = rows.where(F.col("lines").isNull() | own)
    left = once(lines, lambda x: F.array_join(F.transform(others(x, F.filter("lines", lambda i: F.trim(x[i]) != "")), lambda i: x[i]), "\n"))
    changed = {"text": F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(left)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("lines").isNull(), F.col("doc.n_chars")).otherwise(F.length(left)).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """The whole documents table without its recurring lines."""
    return drop_recurring_lines(read(spark, root, "documents"))
