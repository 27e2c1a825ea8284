"""Referral trees against a walk up each line, bounded fits, calibration and scan counts."""

import datetime as dt
import random

import pytest
from cohortflow.operators import growth as W
from cohortflow.plans import model_queries as Q
from cohortflow.plans.common import feature_rows, tables

D1 = dt.date(2024, 5, 1)


def walk(inviter: dict) -> dict:
    """``{person: (root, level)}``, one step at a time."""
    found = {}
    for person in inviter:
        seen, at = [], person
        while at in inviter and at not in seen:
            seen.append(at)
            at = inviter[at]
        root = min(seen[seen.index(at):]) if at in seen else at
        if person != root:
            level, at = 0, person
            while at != root:
                level, at = level + 1, inviter[at]
            found[person] = (root, level)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_referral_roots_match_a_walk(spark, seed):
    rnd = random.Random(seed)
    inviter = {f"p{i}": f"p{rnd.randrange(60)}" for i in range(50)}
    inviter |= {f"long{i}": f"long{i + 1}" for i in range(20)}
    inviter |= {"ring1": "ring2", "ring2": "ring3", "ring3": "ring1", "tail": "ring2", "tip": "tail"}
    inviter = {a: b for a, b in inviter.items() if a != b}
    links = spark.createDataFrame(list(inviter.items()), "person string, inviter string")
    assert {r.person: (r.root, r.level) for r in W.referral_roots(links).collect()} == walk(inviter)


def test_referral_report_counts_people_once(spark):
    at = [dt.datetime(2024, 5, 1, h) for h in range(5)]
    invites = spark.createDataFrame(
        [("1", "a", "b", at[0], 2.0), ("2", "z", "b", at[1], 9.0), ("3", "b", "c", at[2], None), ("4", "c", "c", at[0], 5.0), ("5", None, "d", at[0], 5.0)],
        "log_id string, inviter string, invitee string, created_at timestamp, reward double")
    labelled = spark.createDataFrame([("b", 0), ("b", 1), ("a", 1)], "user_id string, y int")
    assert [tuple(r) for r in W.referral_report(invites, labelled).collect()] == [("a", 2, 1, 2, 2.0, 1, 1, 1.0)]
    assert W.referral_report(invites.limit(0), labelled).collect() == []


def test_calibration_lists_all_bands(spark):
    scored = spark.createDataFrame([("a", D1, 1.0), ("b", D1, 0.95), ("c", D1, 0.05), ("d", dt.date(2024, 5, 9), 0.5)],
                                   "user_id string, cohort_date date, probability double")
    known = spark.createDataFrame([("a", D1, 1), ("b", D1, 0), ("c", D1, 0)], "user_id string, cohort_date date, y int")
    got = {r.band: (r.new_users, r.retained, r.observed_rate) for r in Q.calibration(scored, known).collect()}
    assert len(got) == 10 and got[9] == (2, 1, 0.5) and got[0] == (1, 0, 0.0) and got[4] == (0, 0, None)


def test_features_read_the_event_log_twice(spark, sf0001):
    rows = feature_rows(tables(spark, sf0001))
    aligned = Q.align_columns(spark, sf0001)
    for df in (rows, aligned):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("distinct_id#") > 0
        scans = [line for line in plan.splitlines() if "Relation" in line and "distinct_id#" in line]
        assert len(scans) == 2
