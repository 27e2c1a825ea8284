"""Laws of the queries that have no exact statement: approximate answers within their
bounds, reruns that replace, and models that recover a planted signal."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.operators import activity as A
from cohortflow.operators import cleaning as K
from cohortflow.operators import metrics as X
from cohortflow.plans import activity_queries, cleaning_queries, cohort_queries, model_queries
from cohortflow.session import work_dir
from cohortflow.sources import cohort_files, ingest
from cohortflow.sources.tables import SCHEMAS, read_table

D1 = dt.date(2024, 1, 1)


def test_approx_daily_actives_within_five_percent(spark, sf001):
    exact = {r.day: r.active_users for r in activity_queries.daily_active_users(spark, sf001).collect()}
    approx = {r.day: r.active_users for r in activity_queries.approx_daily_active_users(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_top_titles_are_the_exact_top(spark, sf001):
    ev = read_table(spark, sf001, "app_events")
    got = [(r.title, r.views, r.rank) for r in A.top_campaign_titles(ev, 10).collect()]
    from cohortflow.operators.features import campaign_views
    exact = sorted(((r.title, r["count"]) for r in campaign_views(ev).groupBy("title").count().collect()),
                   key=lambda t: (-t[1], t[0]))[:10]
    assert [(t, v) for t, v, _ in sorted(got, key=lambda g: g[2])] == exact


def test_approx_trim_differs_only_between_thresholds(spark, sf001):
    rows = cleaning_queries.trim_input(cleaning_queries.tables(spark, sf001)).cache()
    exact, te = K.percentile_trim(rows, cleaning_queries.TRIM_STEPS, exact=True)
    approx, ta = K.percentile_trim(rows, cleaning_queries.TRIM_STEPS, exact=False)
    a = {tuple(r[k] for k in KEY): r for r in exact.collect()}
    b = {tuple(r[k] for k in KEY): r for r in approx.collect()}
    for key in set(a) ^ set(b):
        r = a.get(key) or b.get(key)
        assert any(min(te[c], ta[c]) <= r[c] <= max(te[c], ta[c]) for c, _ in cleaning_queries.TRIM_STEPS)


def test_cohort_file_load_report(spark):
    # Made-up id file lines: blanks, a carriage return, a repeat and a badly named file.
    lines = spark.createDataFrame(
        [("userid_2024-01-01", 1, "aa"), ("userid_2024-01-01", 2, "aa\r"), ("userid_2024-01-01", 3, ""),
         ("userid_2024-01-01", 5, " bb\t"), ("userid_2024-01-02", 1, "aa"), ("userid_2024-02-30", 1, "cc"),
         ("notes.txt", 1, "dd")], SCHEMAS["cohort_id_lines"])
    rows = sorted(tuple(r) for r in cohort_files.cohort_file_load(lines).collect())
    assert rows == [("aa", D1), ("aa", dt.date(2024, 1, 2)), ("bb", D1)]
    report = {r.file_name: (r.lines, r.blank_skipped, r.repeated_removed, r.ids)
              for r in cohort_files.cohort_file_report(lines).collect()}
    assert report == {"userid_2024-01-01": (4, 1, 1, 2), "userid_2024-01-02": (1, 0, 0, 1)}


def test_ingest_quarantines_with_reasons(spark):
    t = dt.datetime(2024, 1, 1, 8)
    good = ("0123456789abcdef01234567", D1, t, t, "share", None, None, None, None, None)
    raw = spark.createDataFrame(
        [good, good, ("0123456789ABCDEF01234567", D1, t, t, "share", None, None, None, None, None),
         ("0123456789abcdef01234567", D1, t, t, "", None, None, None, None, None),
         ("0123456789abcdef01234567", D1, None, t, "share", None, None, None, None, None),
         ("0123456789abcdef01234567", dt.date(2024, 1, 2), t, t, "share", None, None, None, None, None)],
        SCHEMAS["app_events"])
    table, quarantine = work_dir(spark, "t_ingest"), work_dir(spark, "t_quarantine")
    ingest.ingest_events(raw, table, quarantine)
    ingest.ingest_events(raw, table, f"{quarantine}-2")
    assert spark.read.parquet(table).count() == 1
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["bad_distinct_id", "event_date_mismatch", "missing_event", "missing_event_time"]


def test_cohort_lists_rerun_replaces_days(spark, sf0001):
    out = work_dir(spark, "t_lists")
    first = cohort_queries.daily_new_user_cohorts(spark, sf0001, out_path=out).count()
    cohort_queries.daily_new_user_cohorts(spark, sf0001, start="2024-05-03", end="2024-05-03", out_path=out)
    assert cohort_queries.daily_new_user_cohorts(spark, sf0001, out_path=out).count() == first


def test_label_upsert_reruns_never_duplicate(spark, sf0001):
    table = work_dir(spark, "t_upsert")
    full = cohort_queries.retention_label_upsert(spark, sf0001, table_path=table).count()
    days = [dt.date(2024, 5, 10), dt.date(2024, 5, 4), dt.date(2024, 5, 10)]
    cohort_queries.upsert_labels(cohort_queries.tables(spark, sf0001), table, days)
    again = spark.read.parquet(table)
    assert again.count() == full == again.select(*KEY).distinct().count()


def planted(spark, n=600, seed=0):
    """Rows where y is decided by x1 alone; x2 is noise and x3 constant."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x1, x2 = rnd.random(), rnd.random()
        y = 1 if x1 + 0.1 * (rnd.random() - 0.5) > 0.5 else 0
        rows.append((f"{i:024x}", D1, x1, x2, 0.0, y, "train" if i % 10 < 7 else "test"))
    return spark.createDataFrame(rows, "user_id string, cohort_date date, x1 double, x2 double, x3 double, y int, "
                                       "split string")


def _majority_accuracy(df):
    counts = {r.y: r["count"] for r in df.filter("split = 'train'").groupBy("y").count().collect()}
    major = max(counts, key=counts.get)
    test = df.filter("split = 'test'")
    return test.filter(F.col("y") == major).count() / test.count()


def test_report_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "y int, prediction int")
    rows = {r.class_label: r for r in X.classification_report(df).collect()}
    assert rows["1"].precision == 0.0 and rows["1"].f1 == 0.0 and rows["weighted avg"].support == 3
    assert rows["0"].recall == 1.0


def test_label_never_enters_the_features():
    from cohortflow.ml.bundle import ChurnBundle
    bundle = ChurnBundle("missing", [], {}, {}, [], [], ["a", "y"])
    with pytest.raises(ValueError):
        bundle.check()


def test_scaling_check_passes_on_real_rows(spark, sf001):
    rows = {r.split: r for r in model_queries.scaling_check(spark, sf001).collect()}
    assert rows["train"].passed and rows["train"].max_scaled == 1.0 and rows["test"].passed
