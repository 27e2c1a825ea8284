"""Small tables with values that are easy to get wrong.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow import KEY, session
from cohortflow.operators import cohorts, encoding, features, profiling
from cohortflow.plans import cohort_queries, feature_queries, model_queries
from cohortflow.plans.common import labels, tables
from cohortflow.session import work_dir
from cohortflow.sources import cohort_files, ingest, kpi_sheet, sinks
from cohortflow.sources.tables import SCHEMAS, Tables

DAY = dt.date(2024, 1, 1)
UID = "0123456789abcdef01234567"


def event(uid=UID, title=None, day=DAY):
    at = dt.datetime(day.year, day.month, day.day, 9)
    return (uid, day, at, at, "$AppViewScreen", None, None, None, "活动页", title)


def test_an_id_with_a_line_break_is_quarantined_once_however_often_a_day_runs(spark):
    raw = spark.createDataFrame([event(UID + "\n"), event(), event()[:1] + (None,) + event()[2:]], SCHEMAS["app_events"])
    table, bad = work_dir(spark, "t_ingest"), work_dir(spark, "t_bad")
    for _ in range(2):
        ingest.ingest_events(raw, table, bad)
    assert spark.read.parquet(table).count() == 1
    assert sorted(r.reason for r in spark.read.parquet(bad).collect()) == ["bad_distinct_id", "event_date_mismatch"]


def test_a_larger_log_is_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_PARTITION", 2)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    raw = spark.createDataFrame([event(title=str(i // 2)) for i in range(8 * usual)], SCHEMAS["app_events"])
    assert session.enough_partitions(spark, 1) == usual
    assert session.spread(raw, raw.count(), "title").rdd.getNumPartitions() == 4 * usual
    dealt, spread = [], ingest.spread
    monkeypatch.setattr(ingest, "spread", lambda df, n, *columns: dealt.append(n) or spread(df, n, *columns))
    table = work_dir(spark, "t_ingest")
    ingest.ingest_events(raw, table, work_dir(spark, "t_bad"))
    assert dealt == [8 * usual] and spark.read.parquet(table).count() == 4 * usual


IDS = [" a ", "b\t", "c,\"d\" ", "", "a\nb", "\r\nc\r", "\\n", "\\\\\n\\", "\"", "é\u2028"]


def test_csv_returns_every_id_as_stored(spark):
    rows = spark.createDataFrame([(i, n) for n, i in enumerate([*IDS, None])], "user_id string, n int")
    path = work_dir(spark, "t_csv")
    sinks.write_csv(rows, path)
    assert [r[0] for r in sorted(sinks.read_csv(spark, path, rows.schema).collect(), key=lambda r: r.n)] == [*IDS, None]


def test_cohort_lists_return_every_id_as_stored(spark):
    path = work_dir(spark, "t_lists")
    sinks.write_cohort_lists(spark.createDataFrame([(i, DAY) for i in IDS], "user_id string, cohort_date date"), path)
    assert sorted(map(tuple, sinks.read_cohort_lists(spark, path).collect())) == sorted((i, DAY) for i in IDS)


def test_raw_id_files_are_dated_by_their_name(spark, tmp_path):
    for name, text in {"userid_2024-05-01": "a\n b\r\n\na\n", "userid_2024-05-02": "a", "userid_2024-05-xx": "c\n", "notes.txt": "d\n"}.items():
        (tmp_path / name).write_text(text, newline="")
    got = sorted(map(tuple, cohort_files.load_id_files(spark, f"{tmp_path}/*").collect()))
    assert got == [("a", dt.date(2024, 5, 1)), ("a", dt.date(2024, 5, 2)), ("b", dt.date(2024, 5, 1))]


def write_tables(spark, events):
    """All tables, empty but for the event log."""
    root = work_dir(spark, "t_tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(events if name == "app_events" else [], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("days", [0, 2])
def test_jobs_that_write_tables_run_on_an_empty_and_a_short_log(spark, days):
    root = write_tables(spark, [event(day=DAY + dt.timedelta(i))[:4] + ("firstLogin",) + event()[5:] for i in range(days)])
    assert cohort_queries.daily_new_user_cohorts(spark, root).count() == days
    assert [r.observed for r in cohort_queries.retention_labels(spark, root).collect()] == [False] * days
    assert cohort_queries.retention_label_upsert(spark, root).count() == 0
    assert feature_queries.feature_table_daily_upsert(spark, root).count() == 0


def test_a_column_without_values_has_a_profile_row(spark):
    rows = spark.createDataFrame([("x", None), ("x", None)], "os string, city string")
    got = {r.column_name: (r.n, r.distinct_values, r.top, r.freq) for r in profiling.categorical_profile(rows, ["os", "city"]).collect()}
    assert got == {"os": (2, 1, "x", 2), "city": (0, 0, None, 0)}


def test_weights_with_one_class_present(spark):
    rows = spark.createDataFrame([(1,), (1,)], "y int")
    assert [r.weight for r in encoding.balanced_class_weights(rows).collect()] == [0.5, 0.5]


@pytest.mark.parametrize("text,number", [("12d", None), ("nan", None), ("Infinity", None), ("1e3", None), (" 11.50% ", 11.5), ("-.5", -0.5), ("7.", 7.0), ("5\n6", None)])
def test_kpi_numbers_are_decimal(spark, text, number):
    sheet = spark.createDataFrame([("1/2/24", text, "1")], "user_time string, transform_rate string, churn_rate string")
    assert kpi_sheet.kpi_sheet_clean(sheet).first().transform_rate == number


def test_every_campaign_title_keeps_its_own_column(spark):
    titles = ["Sale", "sale", "a.b", "a`b", "a b", "a_b", "x=1;", "\u00e9", "e\u0301"]
    events = spark.createDataFrame([event(title=t) for i, t in enumerate(titles) for _ in range(i + 1)], SCHEMAS["app_events"])
    cohort = spark.createDataFrame([(UID, DAY)], "user_id string, cohort_date date")
    orders = spark.createDataFrame([], SCHEMAS["shop_orders"]), spark.createDataFrame([], SCHEMAS["group_orders"])
    for table in (features.campaign_page_pivot(cohort, features.campaign_page_views(cohort, events)),
                  features.extra_first_day_features(cohort, *orders, events)):
        path = work_dir(spark, "t_pivot")
        table.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        row = stored.first()
        assert {t: row[c] for c, t in features.page_titles(stored).items()} == {t: i + 1 for i, t in enumerate(titles)}


def test_a_range_without_new_users_gives_an_empty_table(spark, sf0001):
    assert feature_queries.first_day_features(spark, sf0001, start="2020-01-01", end="2020-01-02").count() == 0


def test_training_labels_do_not_depend_on_the_days_to_be_scored(spark, sf0001):
    t, first_scored = tables(spark, sf0001), dt.date(2024, 6, 1)
    kept = model_queries.settled_before(cohorts.new_user_cohort(t.app_events), first_scored)

    class Earlier(Tables):
        @property
        def app_events(self):
            return t.app_events.filter(F.col("event_date") < F.lit(first_scored))

    now, then = (sorted(map(tuple, labels(x, 3, kept).collect())) for x in (t, Earlier(spark, sf0001)))
    assert now == then and all(r[3] for r in now)


def test_user_days_are_read_without_a_shuffle(spark):
    root = write_tables(spark, [event(f"{u:024x}", day=DAY + dt.timedelta(u * i % 9))[:4] + (["firstLogin", "share"][i % 2],) + event()[5:] for u in range(50) for i in range(8)])
    for threshold in ("-1", "10m"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        rows = cohort_queries.labelled_demand_counts(spark, root)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" not in plan and "Bucketed: true" in plan
    assert rows.select(*KEY, "y", "observed").exceptAll(cohort_queries.retention_labels(spark, root)).isEmpty()
    assert rows.count() == cohort_queries.retention_labels(spark, root).count() > 50
