"""Streaming jobs on a few made-up event rows landing in arrival order, with a late row,
an exact repeat, a bad row, a device whose clock is years ahead and a restart from the checkpoint."""

import datetime as dt
import os
import random
from cohortflow.session import work_dir
from cohortflow.sources.tables import SCHEMAS
from cohortflow.streaming import campaign_views as CV
from cohortflow.streaming import ingest as IN
from cohortflow.streaming import new_users as NU
from cohortflow.streaming.source import event_stream, run_to_end

U1, U2 = "aaaaaaaaaaaaaaaaaaaaaaaa", "bbbbbbbbbbbbbbbbbbbbbbbb"


def ev(uid, day, hour, event, late_hours=0.0, screen=None, title=None):
    t = dt.datetime(2024, 1, day, hour)
    return (uid, t.date(), t, t + dt.timedelta(hours=late_hours), event, None, "iOS", None, screen, title)


ROWS = [
    ev(U1, 1, 9, "firstLogin"), ev(U1, 1, 9, "firstLogin"), ev(U1, 1, 10, "$AppViewScreen", 0, "活动页", "sale"),
    ev(U2, 2, 8, "firstLogin", late_hours=70), ev(U2, 5, 8, "share"), ev(U1, 4, 12, "share"),
    ev(U1, 2, 9, "$AppViewScreen", 1, "活动页", "sale"), ev(U1, 6, 9, "share"),
    ("not-an-id", dt.date(2024, 1, 3), dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3), "share",
     None, None, None, None, None),
    # A device clock in 2030; the server received both rows on the first day.
    *((U1, dt.date(2030, 1, 15), dt.datetime(2030, 1, 15, 9), dt.datetime(2024, 1, 1, 9), event, None, "iOS", None, "活动页", "sale")
      for event in ("firstLogin", "$AppViewScreen")),
]


def replay(spark, name, start_job):
    work = work_dir(spark, name)
    landing = f"{work}/landing"
    order = sorted(ROWS, key=lambda r: r[3])
    half = len(order) // 2
    spark.createDataFrame(order[:half], SCHEMAS["app_events"]).coalesce(1).write.parquet(f"{landing}/s0")
    run_to_end(*start_job(event_stream(spark, f"{landing}/*"), work))
    spark.createDataFrame(order[half:], SCHEMAS["app_events"]).coalesce(1).write.parquet(f"{landing}/s1")
    run_to_end(*start_job(event_stream(spark, f"{landing}/*"), work))
    return work


def batch(spark):
    return spark.createDataFrame(ROWS, SCHEMAS["app_events"])


def test_stream_ingest_keeps_each_valid_row_once(spark):
    w = replay(spark, "t_stream_ingest",
               lambda s, w: IN.start_event_ingest(s, f"{w}/t", f"{w}/q", f"{w}/c"))
    got = IN.read_ingested(spark, f"{w}/t")
    assert got.count() == 9
    assert [r.reason for r in spark.read.parquet(f"{w}/q").collect()] == ["bad_distinct_id"]


def test_stream_ingest_keeps_late_rows_and_drops_late_repeats(spark):
    """Made-up rows: each slice brings a new row, the first row again and one that the server had received ten days before."""
    work = work_dir(spark, "t_stream_ingest_late")

    def run():
        queries = IN.start_event_ingest(event_stream(spark, f"{work}/landing/*"), f"{work}/t", f"{work}/q", f"{work}/c")
        run_to_end(*queries)
        return queries[0].recentProgress

    for i in range(3):
        rows = [ev(U1, 1, 9, "share"), ev(U1, 12 + i, 9, "share"), *[ev(U2, 2 + i, 9, "share", late_hours=1)] * 2]
        spark.createDataFrame(rows, SCHEMAS["app_events"]).coalesce(1).write.parquet(f"{work}/landing/s{i}")
        progress = run()
    assert not any(p["stateOperators"] for p in progress)  # memory does not grow with the rows of a day
    want = [(U1, 1), (U1, 12), (U1, 13), (U1, 14), (U2, 2), (U2, 3), (U2, 4)]
    assert sorted((r.distinct_id, r.event_date.day) for r in IN.read_ingested(spark, f"{work}/t").collect()) == want
    for name in ("2", ".2.crc"):  # as if the job had stopped after its last batch wrote, before that was noted
        os.remove(f"{work.removeprefix('file:')}/c/valid/commits/{name}")
    run()
    assert sorted((r.distinct_id, r.event_date.day) for r in IN.read_ingested(spark, f"{work}/t").collect()) == want


def test_stream_new_users_count_late_logins(spark):
    w = replay(spark, "t_stream_new", lambda s, w: (NU.start_daily_new_users(s, f"{w}/n", f"{w}/c"),))
    got = {r.cohort_date.day: r.new_users for r in NU.read_daily_new_users(spark, f"{w}/n").collect()}
    assert got == {1: 1, 2: 1, 15: 1}


def test_stream_campaign_views_per_hour(spark):
    w = replay(spark, "t_stream_views", lambda s, w: (CV.start_campaign_view_counts(s, f"{w}/v", f"{w}/c"),))
    got = sorted((r.window_start, r.title, r.views) for r in CV.read_campaign_view_counts(spark, f"{w}/v").collect())
    assert got == [(dt.datetime(2024, 1, 1, 10), "sale", 1), (dt.datetime(2024, 1, 2, 9), "sale", 1),
                   (dt.datetime(2030, 1, 15, 9), "sale", 1)]
