"""Filter orders from a stream against SQL over all documents at once."""

import duckdb
import numpy as np

from cohortflow.llm import filter_audit as audit
from cohortflow.session import work_dir

SCHEMA = "doc_id long, text string, lang string, least string, n string"


def made_texts(rng, count):
    """Few different texts, so that most have copies: short and long, dull and varied, with signs and capitals."""
    pick = lambda: " ".join(("Word" if rng.random() < 0.1 else "w") + str(rng.integers(rng.choice([20, 400]))) for _ in range(rng.choice([5, 199, 200, 230])))
    return [None, "", " \n", "$ é😀", "A B"] + [pick() + rng.choice(["", "#"]) for _ in range(count)]


def expected(rows, labels):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR)")
    con.execute("CREATE TABLE labels (doc_id BIGINT, quality INTEGER, toxic INTEGER)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", [r[:3] for r in rows])
    con.executemany("INSERT INTO labels VALUES (?, ?, ?)", labels)
    return sorted(con.execute(audit.FILTER_AUDIT_SQL).fetchall())


def test_smaller_ids_that_arrive_later_take_earlier_counts_back(spark):
    rng = np.random.default_rng(5)
    texts = made_texts(rng, 40)
    rows = [(i, texts[rng.integers(len(texts))], [None, "", "en", "de"][rng.integers(4)], "x", "y") for i in rng.permutation(600).tolist()]
    rows += [(7, texts[9], "en", "x", "y"), (7, texts[9], "en", "x", "y"), (None, texts[9], "en", "x", "y"), (None, texts[9], "de", "x", "y")]
    labels = [(i, i % 2 if i % 3 else None, int(i % 5 == 0)) for i in range(0, 600, 2)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    work = work_dir(spark, "filter_audit_test")

    def land(part, name):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{work}/docs/{name}")

    def run():
        docs = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/docs/*")
        audit.start_failure_counts(docs, marks, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
        return sorted(map(tuple, audit.filter_orders(spark.read.parquet(f"{work}/counts")).collect()))

    land(rows[:200], "a")
    land(rows[200:350], "b")
    assert run() == expected(rows[:350], labels)
    land(rows[350:], "c")
    assert run() == expected(rows, labels)


def test_one_file_and_no_rows(spark):
    work = work_dir(spark, "filter_audit_test")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(1, "same", "en", "x", "y")] * 2 + [(2, "same", "en", "x", "y")]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{work}/docs")
    assert sorted(map(tuple, audit.audit_filters(spark, f"{work}/docs", labels).collect())) == expected(rows, [(9, 1, 1)])
    spark.createDataFrame([], SCHEMA).write.parquet(f"{work}/none")
    assert audit.audit_filters(spark, f"{work}/none", labels).count() == 0
