"""Activity reports over the whole event log: daily actives, heavy accounts, campaign
titles and arrival delays.  Each reduces to ``(user, day)`` or ``(title)`` aggregates,
combined map-side, before any per-day or per-user step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.columns import ntz_micros
from cohortflow.functions.quantiles import exact_group_quantile
from cohortflow.operators.features import campaign_views

LOGIN = "firstLogin"


def user_days(events: DataFrame, login_event: str = LOGIN) -> DataFrame:
    """One row per ``(distinct_id, event_date)``: row count and whether it has a login."""
    return (events.groupBy("distinct_id", "event_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.bool_or(F.col("event") == login_event).alias("login")))


def daily_active_users(events: DataFrame) -> DataFrame:
    return (user_days(events).groupBy(F.col("event_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("active_users"), F.count_if("login").alias("new_users")))


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day; the sketches merge map-side."""
    return (events.groupBy(F.col("event_date").alias("day"))
            .agg(F.approx_count_distinct("distinct_id", rsd).cast("long").alias("active_users")))


def heavy_accounts(events: DataFrame, share_min: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share_min`` of all event rows, with their active days
    and login days."""
    total = events.count()
    per_user = (user_days(events).groupBy("distinct_id")
                .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("active_days"),
                     F.count_if("login").alias("login_days")))
    share = F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return (per_user.withColumn("share", share).filter(F.col("share") >= F.lit(share_min))
            .select("distinct_id", "rows", "share", "active_days", "login_days"))


def top_campaign_titles(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed campaign titles.  Counts per title are combined map-side and
    the top-k is taken per partition before the final merge."""
    views = campaign_views(events).groupBy("title").agg(F.count(F.lit(1)).alias("views"))
    top = views.orderBy(F.desc("views"), F.asc("title")).limit(k)
    w = Window.orderBy(F.desc("views"), F.asc("title"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def late_arrivals(events: DataFrame, late_after_s: float = 600.0, q: float = 0.99,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Per event day: rows, rows arriving more than ``late_after_s`` late, the largest and
    the exact ``q``-quantile delay (linear interpolation, computed by a bracketing
    selection rather than one buffer per day) and rows out of order: received
    after a row of the same user that happened later.

    Order is checked within each user and arrival bucket (``bucket_seconds`` of receive
    time); each bucket's first row is compared with the last row of the user's previous
    non-empty bucket, so no user's whole history lands in one window.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("receive_time")) / F.lit(1e6)
    rows = events.select("distinct_id", "event_date", "event_time", "receive_time",
                         F.floor(ntz_micros("receive_time") / F.lit(bucket_seconds * 1_000_000)).alias("rday"),
                         delay.alias("delay"))
    w = Window.partitionBy("distinct_id", "rday").orderBy("receive_time", "event_time")
    ordered = rows.withColumn("p_rt", F.lag("receive_time").over(w)).withColumn("p_et", F.lag("event_time").over(w))
    last = (rows.groupBy("distinct_id", "rday").agg(F.max(F.struct("receive_time", "event_time")).alias("last")))
    wd = Window.partitionBy("distinct_id").orderBy("rday")
    prev_day = last.select("distinct_id", "rday", F.lag("last").over(wd).alias("prev"))
    joined = ordered.join(prev_day, ["distinct_id", "rday"], "left")
    p_rt = F.coalesce(F.col("p_rt"), F.col("prev.receive_time"))
    p_et = F.when(F.col("p_rt").isNotNull(), F.col("p_et")).otherwise(F.col("prev.event_time"))
    ooo = (p_rt < F.col("receive_time")) & (F.col("event_time") < p_et)
    per_day = (joined.groupBy("event_date")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("delay") > late_after_s).alias("late_rows"),
                    F.max("delay").alias("max_delay_s"),
                    F.count_if(F.coalesce(ooo, F.lit(False))).alias("out_of_order")))
    p99 = exact_group_quantile(rows, ["event_date"], "delay", q, "p99_delay_s")
    return per_day.join(p99, "event_date", "left").select("event_date", "n_rows", "late_rows", "max_delay_s",
                                                          "p99_delay_s", "out_of_order")
