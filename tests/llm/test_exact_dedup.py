"""Exact copies against a dictionary of texts."""

import hashlib
import os

import duckdb
from pyspark.sql import functions as F

from cohortflow.llm import exact_dedup


def brute(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    out = []
    for i, t in rows:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep))
    return sorted(out, key=repr)


ROWS = [(i, "copy") for i in range(40)] + [(100 + i, f"text {i % 7}") for i in range(20)] + [
    (200, None), (201, ""), (202, " "), (203, "Copy"), (None, "lost"), (None, "copy"), (204, "x" * 100_000), (204, "x" * 100_000)]


def test_groups_match_brute_force(docs):
    got = exact_dedup.exact_groups(docs(ROWS, 7), salts=3)
    assert sorted((tuple(r)[:4] for r in got.collect()), key=repr) == brute(ROWS)
    assert {r.digest for r in got.where("doc_id = 3").collect()} == {hashlib.sha256(b"copy").hexdigest()}


def test_texts_with_one_digest_stay_apart(docs):
    short = exact_dedup.exact_groups(docs(ROWS, 7), digest=lambda t: F.substring(F.sha2(t, 256), 1, 1))
    assert sorted((tuple(r)[:4] for r in short.collect()), key=repr) == brute(ROWS)


def test_empty_table(docs):
    assert exact_dedup.exact_groups(docs([])).count() == 0


def test_job_matches_its_statement(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{os.path.join(sf001, 'documents.parquet')}'")
    expected = sorted(con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall())
    assert sorted(tuple(r) for r in exact_dedup.exact_copies(spark, sf001).collect()) == expected
