"""Writers.  Every table is written through Spark's commit protocol, so a stopped job
leaves no partial output visible, and partitioned tables are overwritten partition by
partition ("dynamic" mode): rerunning a day replaces that day only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


LINE_BREAKS = {"\n": "\\n", "\r": "\\r"}
CSV_VALUES = {"encoding": "UTF-8", "dateFormat": "yyyy-MM-dd", "nullValue": "\\N", "escape": '"'}


def write_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Replace the partitions of ``path`` present in ``df``; others stay untouched.  Rows are
    gathered by partition first, so that not every task writes a file for every partition."""
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).format(fmt).save(path))


def read_written(df: DataFrame, path: str, partition_col: str | None = None) -> DataFrame:
    """Read back what was written of ``df``, by its own schema: a table without rows has none to infer."""
    last = [partition_col] if partition_col else []
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[c for c in df.columns if c not in last], *last)


def write_cohort_lists(cohorts: DataFrame, path: str) -> None:
    """One id list per cohort day: ``<path>/cohort_date=<day>/part-*`` text files with an id on each line.  A
    line break inside an id is written as ``\\n`` or ``\\r``, and a backslash as two."""
    line = F.replace("user_id", F.lit("\\"), F.lit("\\\\"))
    for sign, written in LINE_BREAKS.items():
        line = F.replace(line, F.lit(sign), F.lit(written))
    write_partitions(cohorts.select(line.alias("user_id"), "cohort_date"), path, "cohort_date", fmt="text")


def read_cohort_lists(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_cohort_lists`` wrote.  A folder without any day gives no rows."""
    lines = spark.read.text(path)
    if "cohort_date" not in lines.columns:
        lines = lines.withColumn("cohort_date", F.lit(None))

    def read(part):
        for sign, written in LINE_BREAKS.items():
            part = F.replace(part, F.lit(written), F.lit(sign))
        return part

    parts = F.transform(F.split("value", r"\\\\"), read)  # two backslashes stand for one
    return lines.select(F.array_join(parts, "\\").alias("user_id"), F.col("cohort_date").cast("date"))


def upsert_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Merge rows into a table keyed within ``partition_col``: each partition in ``df``
    replaces the stored one, so a repeated run replaces and never duplicates."""
    write_partitions(df, path, partition_col)


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header; dates as yyyy-MM-dd, booleans as true/false, missing values as ``\\N``.  Values
    may hold line breaks, so a file is read by one task and its length is bounded."""
    (df.write.mode("overwrite").options(**CSV_VALUES).option("emptyValue", '""').option("header", True).option("maxRecordsPerFile", 2_000_000)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV with a header using a declared schema.  A leading unnamed index
    column, as written by data-frame libraries, is discarded."""
    header = spark.read.option("header", False).csv(path).first()
    names = list(header) if header else []
    has_index = bool(names) and (names[0] is None or names[0] in ("", "Unnamed: 0")) \
        and len(names) == len(schema.fields) + 1
    fields = ([T.StructField("_index", T.StringType())] if has_index else []) + list(schema.fields)
    df = (spark.read.options(**CSV_VALUES).option("emptyValue", "").option("header", True).option("multiLine", True).option("enforceSchema", True)
          .schema(T.StructType(fields)).csv(path))
    return df.drop("_index") if has_index else df
