"""Find personal data, and words that give it away.

Addresses, card and phone numbers are found by pattern.  Words can reveal them as well: one that
keeps turning up beside the same address tells who is meant even where the address is taken out.
For each protected value and each word near it, the corpus gives their pointwise mutual
information, from the numbers of different texts that hold the value, the word anywhere, and both side by
side.  Where that reaches ``disclosure`` of the value's own information content, the word is marked
wherever it stands, also in texts without the value.

Positions count code points and ends are exclusive.  Missing and empty texts have no spans.  Equal
contexts count once, so copies of a document are no evidence.  Repeated rows each get their spans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import once, read, running_totals, saved, texts

KINDS = ("email", "ip", "card", "phone")
# Each finds what its plain form finds, leftmost first.  A run of characters is entered at its start or
# where the last match ended, and never given back, so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"\p{L}[\p{L}\p{M}]*+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
NEAR = 60  # characters on either side in which words are looked at
PAGE = 1000
TOGETHER = 100


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = F.array(*(F.lit(2 * d if d < 5 else 2 * d - 9) for d in range(10)))
    backwards = F.reverse(digits)

    def worth(i):
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, F.element_at(doubled, digit + 1)).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
            "card": F.when(size.between(12, 19), _luhn(_digits(value))).otherwise(False),
            "phone": size.between(9, 15)}[kind]


def pattern_spans(text: Column, kind: str) -> Column:
    """Array of ``(start, rank, end, kind, value)`` for the valid matches of ``kind`` in ``text``."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    between = F.split(text, PATTERNS[kind], -1)
    span = "struct<start:int,rank:int,end:int,kind:string,value:string>"
    none = F.array().cast(f"array<{span}>")

    def place(pair, before):
        start = before + F.length(pair.gap)
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(pair.value)).alias("end"),
                        F.lit(kind).alias("kind"), pair.value.alias("value")).cast(span)

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    spans = once(pairs, lambda p: F.zip_with(p, running_totals(F.transform(p, lambda x: F.length(x.gap) + F.length(x.value))), place))
    return F.when(text.rlike(PATTERNS[kind]), F.filter(spans, lambda s: _valid(kind, s.value))).otherwise(none)


def _near_words(pages: Column, span: Column) -> Column:
    """The whole words (runs of letters) within ``NEAR`` characters of ``span``, as ``(start, word)``.  The text comes in
    ``pages`` of ``PAGE`` characters: finding a place in a string means reading all before it."""
    first = F.greatest(span.start - NEAR, F.lit(0))

    def cut(at, size):
        page = F.floor(at / PAGE).cast("int")
        return F.substring(F.concat(*(F.coalesce(F.get(pages, page + i), F.lit("")) for i in (0, 1))), at % PAGE + 1, size)

    def words(at, part):
        runs = F.zip_with(F.regexp_extract_all(part, F.lit(WORD), F.lit(0)), F.split(part, WORD, -1), lambda w, g: F.struct(w.alias("word"), g.alias("gap")))
        return F.aggregate(F.filter(runs, lambda x: x.word.isNotNull()), F.struct(at.alias("at"), F.array().cast("array<struct<start:int,word:string>>").alias("all")),
                           lambda s, x: F.struct((s.at + F.length(x.gap) + F.length(x.word)).alias("at"), F.concat(s.all, F.array(
                               F.struct((s.at + F.length(x.gap)).alias("start"), x.word.alias("word")))).alias("all")), lambda s: s.all)

    # One more character at each outer edge tells whether a word is cut there.
    outer = F.greatest(first - 1, F.lit(0))
    before = F.filter(words(outer, cut(outer, span.start - outer)), lambda w: w.start >= first)
    after = F.filter(words(span.end, cut(span.end, F.lit(NEAR + 1))), lambda w: w.start + F.length(w.word) <= span.end + NEAR)
    return F.concat(before, after)


def _different_words(rows: DataFrame) -> DataFrame:
    """``text_hash, word`` for each word of each text, in lower case."""
    return rows.select(F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"))


def _places(text: Column, words: Column, base: Column) -> Column:
    """Spans of kind ``term`` where one of ``words`` stands in ``text`` outside the spans ``base``."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    runs = F.zip_with(found, F.slice(F.split(text, WORD, -1), 1, F.size(found)), lambda w, g: F.struct(w.alias("word"), F.length(g).alias("gap")))

    def place(run, before):
        start = before + run.gap
        return F.struct(start.alias("start"), F.lit(len(KINDS)).alias("rank"), (start + F.length(run.word)).alias("end"), F.lit("term").alias("kind"), F.lower(run.word).alias("word"))

    placed = once(runs, lambda r: F.zip_with(r, running_totals(F.transform(r, lambda x: x.gap + F.length(x.word))), place))
    free = F.filter(F.filter(placed, lambda w: F.array_contains(words, w.word)), lambda w: ~F.exists(base, lambda s: (s.start < w.end) & (w.start < s.end)))
    return F.transform(free, lambda w: F.struct(w.start.alias("start"), w["rank"].alias("rank"), w.end.alias("end"), w.kind.alias("kind")))


def find_personal_data(docs: DataFrame, disclosure: float = 0.8, least: int = 3) -> DataFrame:
    """``doc_id, base, revealing`` for each document: arrays of ``(start, rank, end, kind)`` in this order, the second
    with the words (kind ``term``) that give a protected value away, wherever they stand.  A word needs ``least``
    different contexts with the value."""
    rows = texts(docs)
    for kind in KINDS:
        rows = rows.withColumn(kind, pattern_spans(F.col("text"), kind))
    base = F.array_sort(F.concat(*KINDS))
    pages = F.when(F.size("base") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0)))
    near = once(pages, lambda p: F.transform("base", lambda s: F.struct(F.concat_ws(":", s.kind, s.value).alias("entity"), _near_words(p, s).alias("words"))))
    rows = rows.withColumn("base", base).withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    found = saved(rows.select("doc_id", "row", "base", near.alias("near")), "personal_data")

    contexts = found.select("row.text_hash", F.explode("near").alias("near")).select(
        "text_hash", "near.entity", F.array_distinct(F.transform("near.words", lambda w: F.lower(w.word))).alias("words"))
    beside = contexts.withColumn("context", F.xxhash64("words")).select("text_hash", "entity", "context", F.explode("words").alias("word"))
    pairs = saved(beside.groupBy("entity", "word").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("text_hash").alias("both"))
                  .where(F.col("contexts") >= least), "pairs")
    by_entity = contexts.groupBy("entity").agg(F.count_distinct("text_hash").alias("with_entity"))
    words = _different_words(texts(docs))
    by_word = words.join(pairs.select("word").distinct(), "word").distinct().groupBy("word").agg(F.count("*").alias("with_word"))
    total = found.agg(F.count_distinct("row.text_hash").alias("total"))
    information = F.log(F.col("total") / F.col("with_entity"))
    shared = F.log(F.col("both") * F.col("total") / (F.col("with_entity") * F.col("with_word")))
    tells = saved(pairs.join(by_entity, "entity").join(by_word, "word").join(F.broadcast(total))
                  .where((information > 0) & (shared >= disclosure * information)).select("word").distinct(), "revealing_words")
    holders = words.join(tells, "word").groupBy("text_hash").agg(F.collect_set("word").alias("words"))
    holding = rows.select("row", "text", "base").join(holders, F.col("row.text_hash") == F.col("text_hash"))
    revealing = holding.select("row", _places(F.col("text"), F.col("words"), F.col("base")).alias("revealing")).dropDuplicates(["row"])
    plain = F.transform("base", lambda s: F.struct(s.start.alias("start"), s["rank"].alias("rank"), s.end.alias("end"), s.kind.alias("kind")))
    out = found.select("doc_id", "row", plain.alias("base")).join(revealing.withColumnRenamed("row", "_row"), F.col("row").eqNullSafe(F.col("_row")), "left")
    return out.select("doc_id", F.col("row.text_hash").alias("text_hash"), "base", F.coalesce("revealing", F.array().cast(out.schema["base"].dataType)).alias("revealing"))


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; a span inside another is dropped.

    Spans are put in ``TOGETHER`` at a time, each lot into its own part of the text."""
    def put_lot(done, lot):
        part = F.substring(text, done.at + 1, F.array_max(F.transform(lot, lambda s: s.end)) - done.at)

        def put(p):
            def one(state, s):
                gap = F.substring(p, state.at - done.at + 1, s.start - state.at)
                new = F.struct(F.concat(state.out, gap, F.lit("["), F.upper(s.kind), F.lit("]")).alias("out"), s.end.alias("at"))
                return F.when(s.start >= state.at, new).otherwise(state)

            return F.aggregate(lot, F.struct(F.lit("").alias("out"), done.at.alias("at")), one)

        return once(once(part, put), lambda new: F.struct(F.concat(done.out, F.array(new.out)).alias("out"), new.at.alias("at")))

    lots = once(F.array_sort(spans), lambda all_spans: F.transform(
        F.sequence(F.lit(0), F.size(all_spans), F.lit(TOGETHER)), lambda i: F.slice(all_spans, i + 1, TOGETHER)))
    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(F.filter(lots, lambda lot: F.size(lot) > 0), start, put_lot,
                       lambda s: F.concat(F.array_join(s.out, ""), F.substring(text, s.at + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole documents table: counts by kind, and all spans."""
    found = find_personal_data(read(spark, root, "documents"))

    def count(kind):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("base", "revealing"))).alias("spans"))
