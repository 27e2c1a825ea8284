"""Per-day new-user id files (``userid_<yyyy-mm-dd>``, one id per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_PATTERN = r"^userid_(\d{4}-\d{2}-\d{2})$"
_SPACE = "[ \t\r\n\f\u000b]"


def strip_space(c):
    """Remove leading and trailing spaces, tabs and line-break characters."""
    return F.regexp_replace(c, f"^{_SPACE}+|{_SPACE}+$", "")


def read_id_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Raw id files as ``(file_name, line_no, line)``; the file name comes from the
    scan's metadata, so the date never needs to be inside the file."""
    raw = spark.read.text(path_glob).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    return raw.withColumn("line_no", F.monotonically_increasing_id()).select("file_name", "line_no", "line")


def parse_id_lines(lines: DataFrame) -> DataFrame:
    """Lines of id files -> ``(file_name, cohort_date, user_id, blank)`` for files whose
    name matches the pattern; ``user_id`` is the line stripped of white space."""
    date_text = F.regexp_extract("file_name", FILE_PATTERN, 1)
    parsed = lines.select("file_name", F.try_to_date(F.nullif(date_text, F.lit("")), "yyyy-MM-dd")
                          .alias("cohort_date"), strip_space(F.col("line")).alias("user_id"))
    return (parsed.filter(F.col("cohort_date").isNotNull())
            .withColumn("blank", (F.col("user_id") == "") | F.col("user_id").isNull()))


def cohort_file_load(lines: DataFrame) -> DataFrame:
    """Cohort rows from id-file lines: one per distinct ``(user_id, cohort_date)``."""
    return (parse_id_lines(lines).filter(~F.col("blank"))
            .select("user_id", "cohort_date").distinct())


def cohort_file_report(lines: DataFrame) -> DataFrame:
    """Per file: lines read, blank lines skipped, repeated ids removed, ids kept."""
    parsed = parse_id_lines(lines)
    per_id = (parsed.filter(~F.col("blank")).groupBy("file_name", "user_id")
              .agg(F.count(F.lit(1)).alias("n")))
    ids = per_id.groupBy("file_name").agg(F.count(F.lit(1)).alias("ids"),
                                          F.sum(F.col("n") - 1).alias("repeated_removed"))
    blanks = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"),
                                             F.count_if("blank").alias("blank_skipped"))
    return (blanks.join(ids, "file_name", "left")
            .fillna(0, subset=["ids", "repeated_removed"]))


def load_id_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Cohort rows straight from raw id files."""
    return cohort_file_load(read_id_files(spark, path_glob))
