"""Small hand-computed cases for the operators; the inputs are built here."""

import datetime as dt
import math

import pytest

from cohortflow.operators import cleaning as K
from cohortflow.operators import cohorts as C
from cohortflow.operators import encoding as E
from cohortflow.operators import features as FT
from cohortflow.operators import paths as P
from cohortflow.operators import profiling as R
from cohortflow.sources.tables import SCHEMAS

D1 = dt.date(2024, 1, 1)


def events(spark, rows):
    """Event rows from (id, day, second, event, action_type, screen) tuples."""
    out = []
    for i, (uid, day, sec, event, action, screen) in enumerate(rows):
        ts = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=sec)
        out.append((uid, day, ts, ts + dt.timedelta(seconds=1), event, action, "iOS", "北京", screen, None))
    return spark.createDataFrame(out, SCHEMAS["app_events"])


def day(n):
    return D1 + dt.timedelta(days=n)


def test_retention_label_counts_exactly_day_n(spark):
    ev = events(spark, [("A", D1, 1, "firstLogin", None, None), ("A", day(3), 5, "share", None, None),
                        ("B", D1, 1, "firstLogin", None, None), ("B", day(1), 1, "share", None, None),
                        ("B", day(2), 1, "share", None, None), ("B", day(4), 1, "share", None, None)])
    cohorts = C.new_user_cohort(ev)
    got = {r.user_id: (r.y, r.observed) for r in C.retention_label(cohorts, ev, 3).collect()}
    assert got == {"A": (1, True), "B": (0, True)}


def test_unobserved_day_n(spark):
    ev = events(spark, [("A", D1, 1, "firstLogin", None, None), ("A", day(2), 1, "share", None, None)])
    [row] = C.retention_label(C.new_user_cohort(ev), ev, 3).collect()
    assert (row.y, row.observed) == (0, False)


def test_two_checkins_count_two(spark):
    cohorts = spark.createDataFrame([("u", D1)], "user_id string, cohort_date date")
    checkins = spark.createDataFrame(
        [("1", "u", dt.datetime(2024, 1, 1, 8)), ("2", "u", dt.datetime(2024, 1, 1, 9)),
         ("3", "u", dt.datetime(2024, 1, 2, 9))], SCHEMAS["checkin_logs"])
    points = spark.createDataFrame([("p", "u", dt.datetime(2024, 1, 1, 8), "completeuserinfo", 1)],
                                   SCHEMAS["points_logs"])
    [row] = FT.member_center_features(cohorts, points, checkins).collect()
    assert (row.SignIn, row.completed_info) == (2, 0)


def test_channel_overlap_counts_read_subscriptions_only(spark):
    cohorts = spark.createDataFrame([("u", D1), ("v", D1)], "user_id string, cohort_date date")
    t = dt.datetime(2024, 1, 1, 8)
    logs = spark.createDataFrame(
        [("u", D1, t, "CHANNEL_SUBSCRIBE", "a", True), ("u", D1, t, "CHANNEL_SUBSCRIBE", "b", True),
         ("u", D1, t, "REVIEW_READ", "b", None), ("u", D1, t, "REVIEWS_OPEN", "c", None),
         ("u", D1, t, "REVIEW", "a", None), ("v", D1, t, "REVIEW_READ", "c", None),
         ("v", D1, t, "CHANNEL_SUBSCRIBE", "d", None)], SCHEMAS["user_logs"])
    got = {r.user_id: (r.default_buyer, r.today_read)
           for r in FT.default_channel_overlap(cohorts, logs).collect()}
    assert got == {"u": (2, 1), "v": (None, 0)}


def test_path_steps_must_be_adjacent(spark):
    home, article, curator = "首页", "文章详情页", "买手主页"
    ev = events(spark, [("u", D1, 0, "firstLogin", None, None)] +
                [("u", D1, i + 1, "$AppViewScreen", None, s)
                 for i, s in enumerate([home, home, article, article, curator])])
    cohorts = C.new_user_cohort(ev)
    [row] = P.path_counts(cohorts, P.action_tokens(ev, cohorts)).collect()
    assert (row.path1, row.path2) == (1, 0)


def test_user_without_tokens_has_null_paths(spark):
    ev = events(spark, [("u", D1, 0, "firstLogin", None, None), ("u", D1, 1, "$AppViewScreen", None, "其他")])
    cohorts = C.new_user_cohort(ev)
    [row] = P.path_counts(cohorts, P.action_tokens(ev, cohorts)).collect()
    assert row.path1 is None


def test_mode_fill_takes_smallest_on_tie(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x long")
    assert sorted(r.x for r in K.mode_impute(df, "x").collect()) == [1, 1, 1, 2, 2]


def test_mode_fill_of_all_null_column_keeps_nulls(spark):
    df = spark.createDataFrame([(None,), (None,)], "x long")
    assert [r.x for r in K.mode_impute(df, "x").collect()] == [None, None]


def test_percentile_trim_interpolates_and_drops_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (2,), (100,), (None,)], "x long")
    out, thresholds = K.percentile_trim(df, [("x", 0.999)])
    assert thresholds["x"] == pytest.approx(99.608)
    assert sorted(r.x for r in out.collect()) == [1, 1, 2, 2]


def test_test_channel_removed_null_kept(spark):
    df = spark.createDataFrame([("develop",), (None,), ("Oppo",), ("develop ",)], "fromchannel string")
    assert sorted(str(r.fromchannel) for r in K.exclude_test_traffic(df).collect()) == ["None", "Oppo", "develop "]


def test_null_os_and_channel(spark):
    df = spark.createDataFrame([(None, None), (None, "Xiaomi"), ("Android", "fenxianghongbao"),
                                ("iOS", "custom")], "os string, fromchannel string")
    got = [(r.os, r.fromchannel) for r in K.channel_groups(K.infer_os(df)).collect()]
    assert got == [("iOS", "iOS_plat"), ("Android", "goodchannel"), ("Android", "op_channel"), ("iOS", "custom")]


def test_channel_allowlist(spark):
    df = spark.createDataFrame([(None, None), ("iOS", None), ("Android", None), ("iOS", "Oppo"), ("iOS", "vivo ")],
                               "os string, fromchannel string")
    got = [r.fromchannel for r in K.channel_allowlist(df).collect()]
    assert got == ["badchannel", "missing", "normal", "Oppo", "badchannel"]


def test_city_tiers_first_match_and_exact(spark):
    df = spark.createDataFrame([("宁波",), (None,), ("杭州 ",), ("苏州",), ("北京",)], "city string")
    assert [r.city for r in K.city_tier(df).collect()] == ["first", "others", "others", "second", "first"]


def test_read_rate_uses_sentinel(spark):
    df = spark.createDataFrame([(0, 3), (None, 6), (4, 1)], "default_buyer long, today_read long")
    got = [r.read_rate for r in K.read_rate(K.replace_sentinels(df)).collect()]
    assert got == [0.25, 0.5, 0.25]


def test_constant_column_correlation_is_null_and_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0)], "a long, b double")
    [row] = R.correlation_pairs(df, ["a", "b"]).collect()
    assert row.r is None and row.flagged is False
    scaled, _ = E.minmax_scale(df, ["a"])
    assert {r.a for r in scaled.collect()} == {0.0}


def test_minmax_is_not_clipped(spark):
    df = spark.createDataFrame([("train", 0), ("train", 10), ("test", 15)], "split string, x long")
    scaled, _ = E.minmax_scale(df, ["x"], fit_on=df.filter("split = 'train'"))
    assert [r.x for r in scaled.collect()] == [0.0, 1.0, 1.5]


def test_frequency_chi_square(spark):
    df = spark.createDataFrame([(1, 0), (1, 0), (3, 1), (3, 1)], "f long, y int")
    [row] = R.chi2_rank(df, ["f"]).collect()
    assert row.score == pytest.approx(2.0)
    assert row.p_value == pytest.approx(math.erfc(1.0))


def test_chi_square_rejects_negative_features(spark):
    df = spark.createDataFrame([(-1, 0), (1, 1)], "f long, y int")
    with pytest.raises(ValueError):
        R.chi2_rank(df, ["f"]).collect()


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,), (1,), (1,), (1,)], "y int")
    got = sorted(r.weight for r in E.balanced_class_weights(df).collect())
    assert got == pytest.approx([2 / 3, 2 / 3, 2 / 3, 2.0])


def test_one_hot_unseen_and_null_are_all_zero(spark):
    df = spark.createDataFrame([("k", D1, "iOS"), ("k2", D1, None), ("k3", D1, "Windows")],
                               "user_id string, cohort_date date, os string")
    rows = E.one_hot(df, {"os": ["iOS", "Android"]}).collect()
    assert [(r.os_iOS, r.os_Android) for r in rows] == [(1, 0), (0, 0), (0, 0)]


def test_align_missing_column_is_an_error(spark):
    df = spark.createDataFrame([("k", D1, 1)], "user_id string, cohort_date date, a long")
    with pytest.raises(ValueError):
        E.align_columns(df, ["a", "b"])


def test_random_fill_is_one_seeded_value(spark):
    df = spark.createDataFrame([("student",), ("worker",), ("other",), (None,), ("x",)], "status string")
    rows = [r.status for r in K.random_category_fill(df, seed=7).collect()]
    assert rows[:2] == ["student", "worker"] and len(set(rows[2:])) == 1 and rows[2] in ("worker", "student")
    again = [r.status for r in K.random_category_fill(df, seed=7).collect()]
    assert again == rows


def test_split_is_stable_per_user(spark):
    df = spark.createDataFrame([(f"{i:024x}", D1 + dt.timedelta(days=k)) for i in range(3000) for k in range(i % 2 + 1)],
                               "user_id string, cohort_date date")
    rows = E.train_test_split(df, seed=2).collect()
    sides = {}
    for r in rows:
        sides.setdefault(r.user_id, set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())
    share = sum(r.split == "test" for r in rows) / len(rows)
    assert abs(share - 0.3) < 0.03


def test_kpi_sheet_odd_rows(spark):
    # Made-up sheet rows for the test, with the typing slips of a hand-kept sheet.
    df = spark.createDataFrame([("1/1/24", "11.50%", "31.2"), (" 1/2/24", " 9.5%", "30%"), (None, None, None),
                                ("", " ", ""), ("13/40/24", "abc", "1.0"), ("12/31/24", "7", None)],
                               SCHEMAS["kpi_sheet"])
    rows = [tuple(r) for r in __import__("cohortflow.sources.kpi_sheet", fromlist=["x"]).kpi_sheet_clean(df).collect()]
    assert rows == [(D1, 11.5, 31.2), (dt.date(2024, 1, 2), 9.5, 30.0), (None, None, 1.0),
                    (dt.date(2024, 12, 31), 7.0, None)]


def test_first_event_ties_break_on_arrival_then_values(spark):
    t = dt.datetime(2024, 1, 1, 8)
    df = spark.createDataFrame(
        [("u", D1, t, t + dt.timedelta(seconds=2), "b", None, None, None, None, None),
         ("u", D1, t, t + dt.timedelta(seconds=1), "z", None, None, None, None, None),
         ("u", D1, t, t + dt.timedelta(seconds=1), "a", "x", None, None, None, None),
         ("u", D1, t, t + dt.timedelta(seconds=1), "a", None, None, None, None, None)], SCHEMAS["app_events"])
    order = ["event_time", "receive_time", "event", "action_type", "os", "city", "screen_name", "title"]
    [row] = C.keep_first(df, ["distinct_id", "event_date"], order).collect()
    assert (row.event, row.action_type) == ("a", None)


def test_first_device_prefers_known_values_on_ties(spark):
    t = dt.datetime(2024, 1, 1, 8)
    df = spark.createDataFrame(
        [("u", D1, t, t, "firstLogin", None, None, "上海", None, None),
         ("u", D1, t, t, "share", None, "iOS", None, None, None)], SCHEMAS["app_events"])
    cohorts = C.new_user_cohort(df)
    [row] = FT.device_location(cohorts, df).collect()
    assert (row.os, row.city) == ("iOS", None)


def test_filters_reach_the_scan(spark, sf001):
    from cohortflow.sources.tables import read_table
    ev = read_table(spark, sf001, "app_events")
    plan = C.new_user_cohort(ev, "2024-05-02", "2024-05-03")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "event_date" in plan
    assert "ReadSchema: struct<distinct_id:string,event_date:date,event:string>" in plan


def test_feature_plans_have_no_python_udf(spark, sf001):
    from cohortflow.plans import cleaning_queries, feature_queries
    for df in (feature_queries.path_counts(spark, sf001), cleaning_queries.fill_defaults(spark, sf001),
               cleaning_queries.clean_quick(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_naive_time_arithmetic_ignores_the_session_zone(spark):
    from cohortflow.functions.columns import instant_as_ntz, ntz_as_instant, ntz_micros
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:30:00' AS a, TIMESTAMP_NTZ'2024-03-10 03:30:00.25' AS b")
        row = df.select((ntz_micros("b") - ntz_micros("a")).alias("d"),
                        instant_as_ntz(ntz_as_instant("b")).alias("back")).first()
        assert row.d == 7_200_250_000 and row.back == dt.datetime(2024, 3, 10, 3, 30, 0, 250000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
