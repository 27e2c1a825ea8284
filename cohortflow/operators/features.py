"""First-day features of new users.

Every feature source is first reduced to one row per ``(user_id, cohort_date)`` (or per
order, where the feature is per order), then left-joined to the cohort rows.  The
aggregates run map-side before the shuffle, so an account with a large share of the
rows is combined per task, and the joins that follow are on unique keys.

Functions that take ``cohorts`` keep its columns and add their own, so they can be chained and the
cohort is computed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.functions.columns import eq_exact, exists_flag, is_true, weekend_flag

# Demand counts: output column -> (event, action_type or None).  The action types are
# the app's follow (关注) and unfollow (取关) labels.
DEMAND_COUNTS = {
    "sub": ("subscribe", "关注"),
    "unsub": ("subscribe", "取关"),
    "purchase": ("payOrder", None),
    "share": ("share", None),
    "favorite": ("favorite", None),
    "read": ("reviewDetail", None),
}

# Occupation status ids of the account table and their decoded names.
STATUS_CODES = {
    "6627a1f30b9e4c51d2a7e810": "student",
    "6627a20c0b9e4c51d2a7e811": "worker",
    "6627a2190b9e4c51d2a7e812": "other",
}

CAMPAIGN_SCREEN = "活动页"          # campaign page
REDIRECT_TITLE = "跳转中"           # placeholder title while redirecting
PROFILE_TASK = "completeUserInfo"


def _by_day(df: DataFrame, user: str, ts: str | None = None, day: str | None = None) -> DataFrame:
    """Rename a source's user and date columns to ``KEY``."""
    d = F.col(day) if day else F.to_date(ts)
    return df.withColumn("user_id", F.col(user)).withColumn("cohort_date", d)


def _exists(df: DataFrame, name: str) -> DataFrame:
    """Distinct keys of ``df`` with a marker column ``name``."""
    return df.select(*KEY).distinct().withColumn(name, F.lit(1))


def _left(cohorts: DataFrame, *sides: DataFrame) -> DataFrame:
    return reduce(lambda acc, s: acc.join(s, KEY, "left"), sides, cohorts)


def first_day_activity(events: DataFrame, counts: dict | None = None) -> DataFrame:
    """One row per active ``(user_id, cohort_date)`` of the event log: the first observed
    ``os`` and ``city`` and the demand counts.

    The first row is the earliest by event time, then arrival time; remaining ties take
    the smallest ``(os, city)`` with nulls last.  Unused outputs are pruned by Catalyst.
    """
    counts = counts or DEMAND_COUNTS
    aggs = []
    for name, (event, action) in counts.items():
        cond = F.col("event") == F.lit(event)
        if action is not None:
            cond = cond & eq_exact("action_type", action)
        aggs.append(F.count_if(cond).alias(name))
    first = F.min(F.struct("event_time", "receive_time", F.col("os").isNull().alias("os_null"),
                           "os", F.col("city").isNull().alias("city_null"), "city")).alias("_first")
    out = (events.select(F.col("distinct_id").alias("user_id"), F.col("event_date").alias("cohort_date"),
                         "event_time", "receive_time", "event", "action_type", "os", "city")
           .groupBy(*KEY).agg(first, *aggs))
    return out.select(*KEY, F.col("_first.os").alias("os"), F.col("_first.city").alias("city"),
                      *counts.keys())


def device_location(cohorts: DataFrame, events: DataFrame) -> DataFrame:
    """The os and city of each cohort row's first event on the cohort day."""
    return _left(cohorts, first_day_activity(events).select(*KEY, "os", "city"))


def demand_counts(cohorts: DataFrame, events: DataFrame, counts: dict | None = None) -> DataFrame:
    """Follows, unfollows, purchases, shares, favourites and reads on the cohort day; 0 if none."""
    counts = counts or DEMAND_COUNTS
    out = _left(cohorts, first_day_activity(events, counts).select(*KEY, *counts.keys()))
    return out.fillna(0, subset=list(counts.keys()))


def decode_status(c, codes: dict | None = None):
    codes = codes or STATUS_CODES
    expr = F.col(c) if isinstance(c, str) else c
    out = None
    for code, name in codes.items():
        out = (F.when(expr == F.lit(code), F.lit(name)) if out is None
               else out.when(expr == F.lit(code), F.lit(name)))
    return out.otherwise(expr)


def account_rows(users: DataFrame) -> DataFrame:
    """Account rows keyed by ``(user_id, date of creation)``."""
    return _by_day(users, "user_id", ts="created_at").select(*KEY, "gender", "status", "from_channel")


def profile_attributes(kept: DataFrame, users: DataFrame, codes: dict | None = None) -> DataFrame:
    """Gender as stored and decoded occupation status of each kept cohort row."""
    acc = account_rows(users).select(*KEY, "gender", decode_status("status", codes).alias("status"))
    return kept.select(*KEY).join(acc, KEY, "left")


def member_center_features(cohorts: DataFrame, points: DataFrame, checkins: DataFrame,
                           task: str = PROFILE_TASK) -> DataFrame:
    """``completed_info``: profile task done that day; ``SignIn``: check-in rows that day."""
    done = _exists(_by_day(points.filter(F.col("task") == F.lit(task)), "user_id", ts="created_at"),
                   "_done")
    signin = (_by_day(checkins, "user_id", ts="checkin_time").groupBy(*KEY)
              .agg(F.count(F.lit(1)).alias("SignIn")))
    out = _left(cohorts, done, signin)
    return out.select(*cohorts.columns, exists_flag("_done").alias("completed_info"),
                      F.coalesce("SignIn", F.lit(0)).cast("long").alias("SignIn"))


def external_features(cohorts: DataFrame, users: DataFrame, coin_links: DataFrame,
                      invites: DataFrame) -> DataFrame:
    """Weekend, acquisition channel, coin-group join and invitation on the cohort day."""
    channel = account_rows(users).select(*KEY, F.col("from_channel").alias("fromchannel"))
    coin = _exists(_by_day(coin_links, "user_id", ts="created_at"), "_coin")
    invited = _exists(_by_day(invites, "invitee", ts="created_at"), "_invited")
    out = _left(cohorts, channel, coin, invited)
    return out.select(*cohorts.columns, weekend_flag("cohort_date").alias("weekend"), "fromchannel",
                      exists_flag("_coin").alias("coin"), exists_flag("_invited").alias("lucky_money"))


def default_channel_overlap(cohorts: DataFrame, user_logs: DataFrame,
                            read_pattern: str = "REVIEW_%") -> DataFrame:
    """``default_buyer``: distinct channels batch-subscribed that day (null if none);
    ``today_read``: how many of those had a read action that day.

    Reduced per ``(user, day, channel)`` and then per ``(user, day)``; only the channels
    in both sets count, so reads of other channels are never paired with subscriptions.
    """
    per_channel = (_by_day(user_logs.filter(F.col("channel").isNotNull()), "user_id", day="log_date")
                   .groupBy(*KEY, "channel")
                   .agg(F.bool_or((F.col("action") == "CHANNEL_SUBSCRIBE") & is_true("batch_subscribe"))
                        .alias("s"),
                        F.bool_or(F.col("action").like(read_pattern)).alias("r")))
    per_day = (per_channel.groupBy(*KEY)
               .agg(F.count_if("s").alias("_s"), F.count_if(F.col("s") & F.col("r")).alias("_sr")))
    out = _left(cohorts, per_day)
    return out.select(*cohorts.columns, F.when(F.col("_s") > 0, F.col("_s")).cast("long").alias("default_buyer"),
                      F.when(F.col("_s") > 0, F.col("_sr")).otherwise(0).cast("long").alias("today_read"))


def first_order_flag(cohorts: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """``payorder``: a paid first order was created on the cohort day."""
    paid = shop_orders.filter(is_true("first_order") & is_true("paid"))
    out = _left(cohorts, _exists(_by_day(paid, "buyer", ts="created"), "_paid"))
    return out.select(*cohorts.columns, exists_flag("_paid").alias("payorder"))


def _group_orders(group_orders: DataFrame) -> DataFrame:
    grp = group_orders.filter(F.col("group_id").isNotNull() & F.col("group_state").isNotNull())
    return _by_day(grp, "buyer", ts="created_at").select(*KEY, "order_id", "paid", "state")


def group_order_rows(cohorts: DataFrame, group_orders: DataFrame) -> DataFrame:
    """Each cohort row's group-buy orders that day, one row per order; a cohort row
    without one gives one row of nulls.

    Written as an inner join plus an anti join rather than a left join, so that AQE
    may split a key with very many orders on either side.
    """
    orders = _group_orders(group_orders)
    keys = cohorts.select(*KEY)
    matched = keys.join(orders, KEY, "inner")
    unmatched = (keys.join(orders.select(*KEY), KEY, "left_anti")
                 .select(*KEY, F.lit(None).cast("string").alias("order_id"),
                         F.lit(None).cast("boolean").alias("paid"),
                         F.lit(None).cast("string").alias("state")))
    return matched.unionByName(unmatched)


def group_purchase_flags(cohorts: DataFrame, group_orders: DataFrame,
                         success_state: str = "complete") -> DataFrame:
    """``general_isgroup``: any group order that day; ``succeed_group``: one paid and complete."""
    per_key = (_group_orders(group_orders).groupBy(*KEY)
               .agg(F.bool_or(is_true("paid") & eq_exact("state", success_state)).alias("_ok")))
    out = _left(cohorts, per_key)
    return out.select(*cohorts.columns, exists_flag("_ok").alias("general_isgroup"),
                      F.when(is_true("_ok"), 1).otherwise(0).cast("int").alias("succeed_group"))


def campaign_views(events: DataFrame) -> DataFrame:
    """Campaign page views with a real title: null, '' and the redirect placeholder are
    not titles.  Titles are kept exactly as stored."""
    return events.filter((F.col("event") == "$AppViewScreen") & (F.col("screen_name") == CAMPAIGN_SCREEN)
                         & F.col("title").isNotNull() & (F.col("title") != "")
                         & (F.col("title") != REDIRECT_TITLE))


def campaign_page_views(cohorts: DataFrame, events: DataFrame) -> DataFrame:
    """Views per cohort row and title on the cohort day (rows with views >= 1 only)."""
    per_title = (campaign_views(events)
                 .groupBy(F.col("distinct_id").alias("user_id"), F.col("event_date").alias("cohort_date"),
                          "title")
                 .agg(F.count(F.lit(1)).alias("views")))
    return per_title.join(cohorts.select(*KEY), KEY, "left_semi")


def campaign_title_vocabulary(views: DataFrame) -> list[str]:
    """The distinct titles, sorted: the columns of the pivot.  A vocabulary, collected
    once; its size is the number of distinct campaign titles."""
    return [r[0] for r in views.select("title").distinct().orderBy("title").collect()]


def campaign_page_pivot(cohorts: DataFrame, views: DataFrame, titles: list[str] | None = None) -> DataFrame:
    """One column per campaign title (the vocabulary), views on the cohort day, 0 if none.

    Titles may hold any characters or differ only in case, so columns are numbered; each carries its
    title as metadata, which Parquet files keep (see ``page_titles``)."""
    if titles is None:
        titles = campaign_title_vocabulary(views)
    if not titles:
        return cohorts
    number = F.array_position(F.array(*map(F.lit, titles)), F.col("title"))
    pivoted = views.withColumn("_page", number).groupBy(*KEY).pivot("_page", list(range(1, len(titles) + 1))).agg(F.sum("views"))
    out = _left(cohorts, pivoted)
    return out.select(*cohorts.columns, *[F.coalesce(F.col(str(i)), F.lit(0)).alias(f"page_{i:04d}", metadata={"title": t})
                                          for i, t in enumerate(titles, 1)])


def page_titles(df: DataFrame) -> dict[str, str]:
    """The title behind each column of a campaign pivot."""
    return {f.name: f.metadata["title"] for f in df.schema.fields if "title" in f.metadata}


def extra_first_day_features(cohorts: DataFrame, shop_orders: DataFrame, group_orders: DataFrame,
                             events: DataFrame, titles: list[str] | None = None) -> DataFrame:
    """The second extraction pass: paid first order, group-buy flags and campaign page
    view counts per cohort row, zero-filled."""
    flags = group_purchase_flags(first_order_flag(cohorts, shop_orders), group_orders)
    return campaign_page_pivot(flags, campaign_page_views(cohorts, events), titles)
