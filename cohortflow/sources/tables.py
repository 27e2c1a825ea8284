"""Declared schemas of the app's raw tables and a reader that applies them.

Tables are read with their declared schema, never an inferred one, so a file with a
drifting type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _TS, _D, _B, _L, _I, _F = (T.StringType(), T.TimestampNTZType(), T.DateType(),
                               T.BooleanType(), T.LongType(), T.IntegerType(), T.DoubleType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "app_events": _schema(("distinct_id", _S), ("event_date", _D), ("event_time", _TS),
                          ("receive_time", _TS), ("event", _S), ("action_type", _S), ("os", _S),
                          ("city", _S), ("screen_name", _S), ("title", _S)),
    "app_users": _schema(("user_id", _S), ("created_at", _TS), ("gender", _S), ("status", _S),
                         ("from_channel", _S)),
    "points_logs": _schema(("log_id", _S), ("user_id", _S), ("created_at", _TS), ("task", _S),
                           ("points", _I)),
    "checkin_logs": _schema(("log_id", _S), ("user_id", _S), ("checkin_time", _TS)),
    "coin_group_links": _schema(("link_id", _S), ("user_id", _S), ("group_id", _S),
                                ("created_at", _TS)),
    "invite_logs": _schema(("log_id", _S), ("inviter", _S), ("invitee", _S), ("created_at", _TS),
                           ("reward", _F)),
    "user_logs": _schema(("user_id", _S), ("log_date", _D), ("log_time", _TS), ("action", _S),
                         ("channel", _S), ("batch_subscribe", _B)),
    "shop_orders": _schema(("order_id", _S), ("buyer", _S), ("created", _TS), ("first_order", _B),
                           ("paid", _B), ("amount", _F)),
    "group_orders": _schema(("order_id", _S), ("buyer", _S), ("created_at", _TS), ("group_id", _S),
                            ("group_state", _S), ("paid", _B), ("state", _S)),
    "cohort_id_lines": _schema(("file_name", _S), ("line_no", _L), ("line", _S)),
    "kpi_sheet": _schema(("user_time", _S), ("transform_rate", _S), ("churn_rate", _S)),
}

EVENT_COLUMNS = [f.name for f in SCHEMAS["app_events"].fields]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).app_events``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
