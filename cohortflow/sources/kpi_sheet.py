"""The hand-kept daily KPI sheet: ``M/d/yy`` dates and percentages typed as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.cohort_files import strip_space


DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _number(c):
    text = strip_space(F.regexp_replace(strip_space(F.col(c)), "%$", ""))
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def kpi_sheet_clean(sheet: DataFrame) -> DataFrame:
    """Typed KPI rows; rows whose three fields are all null or blank are dropped.

    Dates parse as month/day/two-digit year in the 2000s; rates keep their percent
    scale ('11.50%' is 11.5).  Unparseable fields become null.
    """
    fields = ["user_time", "transform_rate", "churn_rate"]
    blank = None
    for c in fields:
        b = F.coalesce(strip_space(F.col(c)) == "", F.lit(True))
        blank = b if blank is None else blank & b
    date_text = strip_space(F.col("user_time"))
    parts = F.regexp_extract(date_text, r"^(\d{1,2})/(\d{1,2})/(\d{2})$", 0)
    user_time = F.when(parts != "", F.try_to_date(date_text, "M/d/yy"))
    return sheet.filter(~blank).select(user_time.alias("user_time"),
                                       _number("transform_rate").alias("transform_rate"),
                                       _number("churn_rate").alias("churn_rate"))
