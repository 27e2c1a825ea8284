"""Cleaning rules for first-day feature rows.  Rules are ordered ``when`` chains over
exact, case-sensitive lists; where lists overlap, the first match wins."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.columns import eq_exact, in_list

CATEGORY_COLUMNS = ["os", "city", "gender", "status"]

# Cities by tier.  宁波 appears in both lists; the first tier wins.
FIRST_TIER = ["北京", "上海", "广州", "天津", "深圳", "重庆", "西安", "南京", "武汉", "成都", "沈阳", "大连", "杭州",
              "宁波", "青岛", "济南", "厦门", "福州", "长沙"]
SECOND_TIER = ["哈尔滨", "长春", "大庆", "宁波", "苏州", "昆明", "合肥", "郑州", "佛山", "南昌", "贵阳", "南宁", "石家庄",
               "太原", "温州", "烟台", "珠海", "常州", "南通", "扬州", "徐州", "东莞", "威海", "淮安", "呼和浩特", "镇江",
               "潍坊", "中山", "临沂", "咸阳", "包头", "嘉兴", "惠州", "泉州", "秦皇岛", "洛阳"]

# Acquisition channels that imply an Android device.
ANDROID_CHANNELS = ["Oppo", "Xiaomi", "Vivo", "Meizu", "Huawei", "Smartisan", "samsung", "Sogouzhushou", "Mk360",
                    "fenxianghongbao", "Anzhi", "Lenovo", "pintuan", "Yingyonghui", "Liantongwo", "zhihukol1",
                    "Mumayi"]
# Channel groups for training.  fenxianghongbao is also listed as bad; op_channel wins.
GOOD_CHANNELS = ["Oppo", "Vivo", "Huawei", "Tencent", "Xiaomi", "xiaomi", "appstore", "Appstore"]
OP_CHANNELS = ["wenzhangfenxiang", "yaoqinghongbao", "fenxianghongbao"]
BAD_CHANNELS = ["Uc", "Meizu", "Smartisan", "Baidu", "samsung", "Sogouzhushou", "Mk360", "Anzhi", "Lenovo", "pintuan",
                "QQkongjian1", "QQkongjian2", "QQkongjian3", "QQkongjian4", "Yingyonghui", "Liantongwo", "zhihukol1",
                "Mumayi"]
# Channels that keep their name in the quick cleaning before scoring.
TRUSTED_CHANNELS = GOOD_CHANNELS

TEST_CHANNEL = "develop"
DEFAULT_CHANNELS_SENTINEL = 12
PURCHASE_CAP = 12


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def fill_defaults(df: DataFrame, categories=None, fill_value: str = "missing") -> DataFrame:
    """Numeric nulls to 0; null categories (os, city, gender, status) to ``missing``."""
    categories = [c for c in (categories or CATEGORY_COLUMNS) if c in df.columns]
    return df.fillna(0, subset=numeric_columns(df)).fillna(fill_value, subset=categories)


def replace_sentinels(df: DataFrame, sentinel: int = DEFAULT_CHANNELS_SENTINEL) -> DataFrame:
    """No batch subscription (null or 0) counts as ``sentinel`` channels; gender
    ``unknown`` becomes ``missing``; channel ``missing`` becomes ``unknown_ios``."""
    out = df
    if "default_buyer" in df.columns:
        out = out.withColumn("default_buyer", F.when(F.coalesce("default_buyer", F.lit(0)) == 0,
                                                     F.lit(sentinel).cast("long"))
                             .otherwise(F.col("default_buyer")))
    if "gender" in df.columns:
        out = out.withColumn("gender", F.when(eq_exact("gender", "unknown"), "missing").otherwise(F.col("gender")))
    if "fromchannel" in df.columns:
        out = out.withColumn("fromchannel", F.when(eq_exact("fromchannel", "missing"), "unknown_ios")
                             .otherwise(F.col("fromchannel")))
    return out


def most_frequent(df: DataFrame, column: str):
    """The most frequent non-null value of ``column``, ties to the smallest; None if
    every value is null.  A grouped count, so it runs map-side."""
    row = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.desc("count"), F.asc(column)).first())
    return None if row is None else row[0]


def mode_impute(df: DataFrame, column: str, value=None) -> DataFrame:
    """Fill nulls of ``column`` with its mode (fitted here unless ``value`` is given)."""
    value = most_frequent(df, column) if value is None else value
    if value is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))


def percentile_trim(df: DataFrame, steps: list[tuple[str, float]], exact: bool = True,
                    accuracy: int = 100000) -> tuple[DataFrame, dict]:
    """Keep rows at or below a percentile, column by column, each threshold computed on
    the rows that survived the previous cut.  Null values fail the cut.

    The exact percentile interpolates linearly between order statistics; its buffer
    holds one count per distinct value, so it suits low-cardinality counts.  Each
    threshold is one scalar brought to the driver; the input should be materialised
    by the caller, as it is scanned once per step.
    """
    thresholds = {}
    out = df
    for column, q in steps:
        agg = (F.percentile(column, F.lit(q)) if exact
               else F.percentile_approx(column, F.lit(q), F.lit(accuracy)))
        t = out.agg(agg.alias("t")).first()["t"]
        thresholds[column] = t
        out = out.filter(F.col(column) <= F.lit(t)) if t is not None else out.filter(F.lit(False))
    return out, thresholds


def threshold_filter(df: DataFrame, column: str = "purchase", cap=PURCHASE_CAP) -> DataFrame:
    return df.filter(F.col(column) <= F.lit(cap))


def exclude_test_traffic(df: DataFrame, column: str = "fromchannel", value: str = TEST_CHANNEL) -> DataFrame:
    """Drop rows whose channel is exactly the test channel; null channels stay."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(value)))


def infer_os(df: DataFrame, android_channels=None) -> DataFrame:
    """A null os becomes Android for an Android store channel, otherwise iOS."""
    android = android_channels or ANDROID_CHANNELS
    guess = F.when(in_list("fromchannel", android), "Android").otherwise("iOS")
    return df.withColumn("os", F.coalesce(F.col("os"), guess))


def channel_groups(df: DataFrame, good=None, op=None, bad=None) -> DataFrame:
    """Platform default for null channels, then good, operations and bad groups;
    unlisted channels pass through."""
    good, op, bad = good or GOOD_CHANNELS, op or OP_CHANNELS, bad or BAD_CHANNELS
    ch = F.col("fromchannel")
    grouped = (F.when(ch.isNull() & eq_exact("os", "iOS"), "iOS_plat")
               .when(ch.isNull() & eq_exact("os", "Android"), "normal")
               .when(in_list(ch, good), "goodchannel")
               .when(in_list(ch, op), "op_channel")
               .when(in_list(ch, bad), "badchannel")
               .otherwise(ch))
    return df.withColumn("fromchannel", grouped)


def channel_allowlist(df: DataFrame, trusted=None) -> DataFrame:
    """Null channels become ``missing`` (iOS) or ``normal`` (Android); trusted channels,
    ``normal`` and ``missing`` keep their names; all else is ``badchannel``."""
    trusted = list(trusted or TRUSTED_CHANNELS) + ["normal", "missing"]
    ch = F.col("fromchannel")
    filled = (F.when(ch.isNull() & eq_exact("os", "iOS"), "missing")
              .when(ch.isNull() & eq_exact("os", "Android"), "normal")
              .otherwise(ch))
    return df.withColumn("fromchannel", F.when(in_list(filled, trusted), filled).otherwise("badchannel"))


def city_tier(df: DataFrame, first=None, second=None, column: str = "city") -> DataFrame:
    first, second = first or FIRST_TIER, second or SECOND_TIER
    tier = (F.when(in_list(column, first), "first").when(in_list(column, second), "second")
            .otherwise("others"))
    return df.withColumn(column, tier)


def read_rate(df: DataFrame) -> DataFrame:
    """``today_read / default_buyer``; both inputs are dropped."""
    rate = F.try_divide(F.col("today_read").cast("double"), F.col("default_buyer").cast("double"))
    return df.withColumn("read_rate", rate).drop("today_read", "default_buyer")


def seeded_choice(seed: int, choices=("worker", "student")) -> str:
    return random.Random(seed).choice(list(choices))


def random_category_fill(df: DataFrame, seed: int = 0, column: str = "status",
                         choices=("worker", "student")) -> DataFrame:
    """Every value outside ``choices`` (null included) gets one seeded draw from them."""
    value = seeded_choice(seed, choices)
    return df.withColumn(column, F.when(in_list(column, choices), F.col(column)).otherwise(F.lit(value)))


def constant_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: min, max and whether it is constant, from one aggregate."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    row = df.agg(*aggs)
    stacked = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").cast("long").alias("min_value"),
                        F.col(f"{c}__max").cast("long").alias("max_value")) for c in columns]
    out = row.select(F.explode(F.array(*stacked)).alias("s")).select("s.*")
    return out.withColumn("dropped", F.coalesce(F.col("min_value") == F.col("max_value"), F.lit(True)))


def drop_constant_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the columns of ``columns`` that hold one value on every row."""
    dropped = [r["column_name"] for r in constant_columns(df, columns).filter("dropped").collect()]
    return df.drop(*dropped)


def clean_quick(rows: DataFrame) -> DataFrame:
    """Rule-only cleaning before scoring: sentinels, fills, city tiers, channel
    allowlist, read rate, then the purchase cap.  Nothing is fitted."""
    out = fill_defaults(replace_sentinels(rows))
    out = channel_allowlist(city_tier(out))
    return threshold_filter(read_rate(out))
