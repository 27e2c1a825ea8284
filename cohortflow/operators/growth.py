"""Growth reports: revenue of new users, weekly changes in active users, and referral trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.functions.columns import is_true
from cohortflow.operators.cohorts import last_event_date
from cohortflow.session import materialize


def revenue_curve(kept: DataFrame, events: DataFrame, shop_orders: DataFrame, max_day: int = 14) -> DataFrame:
    """Per cohort day and each of the days 0 to ``max_day`` after it that the event log has reached: the
    users who have paid an order by then, and what they have spent.

    Orders are summed per buyer and day before the join; running totals are taken over the report itself.
    """
    spent = (shop_orders.filter(is_true("paid")).groupBy(F.col("buyer").alias("user_id"), F.to_date("created").alias("_day"))
             .agg(F.sum(F.coalesce(F.col("amount").cast("double"), F.lit(0.0))).alias("_spent")))
    days = (kept.select(*KEY).join(spent, "user_id").withColumn("day_n", F.date_diff("_day", "cohort_date"))
            .filter(F.col("day_n").between(0, max_day)))
    days = days.withColumn("_first", F.min("day_n").over(Window.partitionBy(*KEY)) == F.col("day_n"))
    per_day = days.groupBy("cohort_date", "day_n").agg(F.count_if("_first").alias("_payers"), F.sum("_spent").alias("_spent"))

    last = F.lit(last_event_date(events)).cast("date")
    spine = (kept.groupBy("cohort_date").agg(F.count("*").alias("new_users"))
             .withColumn("day_n", F.explode(F.sequence(F.lit(0), F.lit(max_day))))
             .filter(F.date_add("cohort_date", F.col("day_n")) <= last))
    so_far = Window.partitionBy("cohort_date").orderBy("day_n")
    out = spine.join(per_day, ["cohort_date", "day_n"], "left").select(
        "cohort_date", "day_n", "new_users", F.coalesce(F.sum("_payers").over(so_far), F.lit(0)).alias("payers"),
        F.coalesce(F.sum("_spent").over(so_far), F.lit(0.0)).alias("revenue"))
    return out.withColumn("revenue_per_user", F.col("revenue") / F.col("new_users"))


def weekly_growth(kept: DataFrame, events: DataFrame) -> DataFrame:
    """Per week after the first (Monday to Sunday): active users, those who stayed from the week before,
    are new or came back, and those who were lost.  A week is complete if the log covers it and the
    week before.

    Activity of this week and of the last one are stacked and meet in one aggregate per user and week.
    """
    def flagged(df, user, week, flag):
        return df.select(F.col(user).alias("user_id"), week.cast("date").alias("week_start"),
                         *[F.lit(f == flag).alias(f) for f in ("now", "before", "joined")])

    active = events.filter("distinct_id IS NOT NULL AND event_date IS NOT NULL").select(
        "distinct_id", F.trunc("event_date", "week").alias("week")).distinct()
    stacked = (flagged(active, "distinct_id", F.col("week"), "now")
               .unionByName(flagged(active, "distinct_id", F.date_add("week", 7), "before"))
               .unionByName(flagged(kept, "user_id", F.trunc("cohort_date", "week"), "joined")))
    users = stacked.groupBy("user_id", "week_start").agg(*[F.bool_or(f).alias(f) for f in ("now", "before", "joined")])
    counts = users.groupBy("week_start").agg(
        F.count_if("now").alias("active"), F.count_if(F.expr("now AND before")).alias("stayed"),
        F.count_if(F.expr("now AND NOT before AND joined")).alias("new"),
        F.count_if(F.expr("now AND NOT before AND NOT joined")).alias("came_back"),
        F.count_if(F.expr("before AND NOT now")).alias("lost"))

    span = events.agg(F.min("event_date").alias("_from"), F.max("event_date").alias("_to"))
    start, end = F.date_add(F.trunc("_from", "week"), 7), F.trunc("_to", "week")
    weeks = span.select("_from", "_to", F.explode(F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 7 DAYS")))).alias("week_start"))
    complete = (F.date_sub("week_start", 7) >= F.col("_from")) & (F.date_add("week_start", 6) <= F.col("_to"))
    return (weeks.withColumn("complete", complete).join(counts, "week_start", "left")
            .fillna(0, subset=["active", "stayed", "new", "came_back", "lost"])
            .select("week_start", "active", "stayed", "new", "came_back", "lost", "complete"))


def _climb(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Follow each person's inviters to the end, doubling the stride each time: ``(person, root, level)``
    of those who reach one, and the others, whose way enters a loop (None if there are none)."""
    state = links.select("person", F.col("inviter").alias("root"), F.lit(1).alias("level"))
    left = None
    while True:
        ahead = state.select(F.col("person").alias("root"), F.col("root").alias("_root"), F.col("level").alias("_level"))
        state = materialize(state.join(ahead, "root", "left").select(
            "person", F.coalesce("_root", "root").alias("root"), (F.col("level") + F.coalesce("_level", F.lit(0))).alias("level"),
            F.col("_root").isNotNull().alias("_moved")))
        moving = state.filter("_moved").count()
        if moving in (0, left):  # a chain that goes on has people at every distance, so some always arrive
            return state.filter("NOT _moved").drop("_moved"), state.filter("_moved").select("person") if moving else None
        left, state = moving, state.drop("_moved")


def _loop_heads(links: DataFrame) -> DataFrame:
    """The smallest person of each loop, for people who all end up in one.  After as many steps as there
    are people, everybody is in a loop and has been all around it."""
    people, steps = links.count(), 1
    state = links.select("person", F.col("inviter").alias("at"), F.col("person").alias("least"))
    while steps < people:
        ahead = state.select(F.col("person").alias("at"), F.col("at").alias("_at"), F.col("least").alias("_least"))
        state = materialize(state.join(ahead, "at").select("person", F.col("_at").alias("at"), F.least("least", "_least").alias("least")))
        steps *= 2
    looped = state.select(F.col("at").alias("person")).distinct()
    return state.filter("person = least").join(looped, "person", "left_semi").select("person")


def referral_roots(links: DataFrame) -> DataFrame:
    """``(person, root, level)`` for ``(person, inviter)`` links, one per person: the first inviter up the
    line and the steps to them.  A loop's smallest person is its root, and has no row."""
    links = materialize(links)
    found, looping = _climb(links)
    if looping is None:
        return found
    rest = materialize(links.join(looping, "person", "left_semi"))
    opened = materialize(rest.join(_loop_heads(rest), "person", "left_anti"))
    return found.unionByName(_climb(opened)[0])


def referral_report(invites: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per original inviter: the people invited through all generations, rewards paid for them, and how
    many of those with a row in ``labelled`` (``user_id``, ``y``) stayed."""
    first = (invites.filter("inviter IS NOT NULL AND invitee IS NOT NULL AND inviter <> invitee").groupBy(F.col("invitee").alias("person"))
             .agg(F.min(F.struct("created_at", "log_id", "inviter", "reward")).alias("_first")))
    first = materialize(first.select("person", "_first.inviter", F.coalesce(F.col("_first.reward").cast("double"), F.lit(0.0)).alias("reward")))
    stayed = labelled.groupBy(F.col("user_id").alias("person")).agg(F.max("y").alias("y"))
    people = referral_roots(first.select("person", "inviter")).join(first.select("person", "reward"), "person").join(stayed, "person", "left")
    out = people.groupBy("root").agg(
        F.count("*").alias("invited"), F.count_if(F.col("level") == 1).alias("direct"), F.max("level").cast("int").alias("max_level"),
        F.sum("reward").alias("reward"), F.count("y").alias("labelled"), F.count_if(F.col("y") == 1).alias("retained"))
    return out.withColumn("rate", F.try_divide(F.col("retained").cast("double"), F.col("labelled")))
