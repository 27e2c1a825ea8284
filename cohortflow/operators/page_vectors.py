"""Campaign page views as one sparse vector a row, for any number of titles.

A vector is two arrays: ``pages`` holds the numbers of the titles seen, ascending, and ``views`` how often each was.
The numbers come from a stored vocabulary that only grows, so vectors of earlier days stay valid when new
campaigns start.
"""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.session import materialize

VOCABULARY = "title string, page int"


def number_titles(titles: DataFrame, first: int = 0) -> DataFrame:
    """Distinct ``title`` rows with their place in sorted order, from ``first``.  Titles are sorted in ranges, and each range
    starts behind the earlier ones."""
    ranges = materialize(titles.repartitionByRange("title").withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    starts = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("title")) - 1
    return ranges.join(F.broadcast(starts), "_range").select("title", (F.lit(first) + F.col("_start") + place).cast("int").alias("page"))


def update_vocabulary(views: DataFrame, path: str) -> DataFrame:
    """The vocabulary stored in ``path`` with the titles of ``views`` that it lacked."""
    spark = views.sparkSession
    spark.createDataFrame([], VOCABULARY).write.mode("append").parquet(path)  # makes the folder on the first run
    stored = spark.read.schema(VOCABULARY).parquet(path)
    new = views.select("title").distinct().join(stored, "title", "left_anti")
    number_titles(new, stored.count()).write.mode("append").parquet(path)
    return spark.read.schema(VOCABULARY).parquet(path)


def page_vectors(cohorts: DataFrame, views: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``cohorts`` with ``pages`` and ``views``; both are empty for a row without campaign views."""
    seen = (views.join(vocabulary, "title").groupBy(*KEY)
            .agg(F.sort_array(F.collect_list(F.struct("page", "views"))).alias("_seen")))
    parts = [F.coalesce(F.col(f"_seen.{name}"), F.array().cast(f"array<{kind}>")).alias(name)
             for name, kind in (("pages", "int"), ("views", "bigint"))]
    seen = seen.withColumn("_seen", F.struct(F.col("_seen.page").alias("pages"), F.col("_seen.views").alias("views")))
    return cohorts.join(seen, KEY, "left").select(*cohorts.columns, *parts)


def title_views(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The views by title again, as ``page_vectors`` took them."""
    pairs = vectors.select(*KEY, F.explode(F.arrays_zip("pages", "views")).alias("_pair"))
    return (pairs.select(*KEY, F.col("_pair.pages").alias("page"), F.col("_pair.views").alias("views"))
            .join(vocabulary, "page").select(*KEY, "title", "views"))


def with_model_vector(vectors: DataFrame, size: int, out: str = "features") -> DataFrame:
    """The vectors as a column for MLlib, of ``size`` places.  Titles numbered later than the model knows are left out."""

    @F.udf(VectorUDT(), useArrow=True)
    def vector(pages, views):
        return SparseVector(size, [(int(p), float(v)) for p, v in zip(pages, views) if p < size])

    return vectors.withColumn(out, vector("pages", "views"))
