"""Classification metrics from a confusion count: one grouped count, then arithmetic
on at most four rows.  0/0 is 0, as in the usual reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _confusion(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.groupBy(F.col(label).cast("int").alias("l"), F.col(prediction).cast("int").alias("p")).count()


def classification_report(df: DataFrame, label: str = "y", prediction: str = "prediction",
                          classes=(0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, plus the support-weighted row."""
    conf = _confusion(df, label, prediction)
    per = []
    for c in classes:
        tp = F.sum(F.when((F.col("l") == c) & (F.col("p") == c), F.col("count")).otherwise(0))
        pp = F.sum(F.when(F.col("p") == c, F.col("count")).otherwise(0))
        ap = F.sum(F.when(F.col("l") == c, F.col("count")).otherwise(0))
        per += [tp.alias(f"tp{c}"), pp.alias(f"pp{c}"), ap.alias(f"ap{c}")]
    wide = conf.agg(*per)
    rows = []
    for c in classes:
        p = F.coalesce(F.try_divide(F.col(f"tp{c}").cast("double"), F.col(f"pp{c}")), F.lit(0.0))
        r = F.coalesce(F.try_divide(F.col(f"tp{c}").cast("double"), F.col(f"ap{c}")), F.lit(0.0))
        f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
        rows.append(F.struct(F.lit(str(c)).alias("class_label"), p.alias("precision"), r.alias("recall"),
                             f1.alias("f1"), F.col(f"ap{c}").cast("long").alias("support")))
    per_class = wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
    total = F.sum("support")

    def wavg(c):
        return F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")), total), F.lit(0.0))
    weighted = per_class.agg(F.lit("weighted avg").alias("class_label"), wavg("precision").alias("precision"),
                             wavg("recall").alias("recall"), wavg("f1").alias("f1"),
                             total.cast("long").alias("support"))
    return per_class.unionByName(weighted)


def model_scores(df: DataFrame, label: str = "y", prediction: str = "prediction", classes=(0, 1)) -> DataFrame:
    """Weighted F1, accuracy (equal to micro-averaged recall) and row count, from one
    aggregate of the confusion count.  Per class, F1 = 2 tp / (predicted + actual)."""
    conf = _confusion(df, label, prediction)
    n = F.sum("count")
    terms = []
    for c in classes:
        tp = F.sum(F.when((F.col("l") == c) & (F.col("p") == c), F.col("count")).otherwise(0))
        pp = F.sum(F.when(F.col("p") == c, F.col("count")).otherwise(0))
        ap = F.sum(F.when(F.col("l") == c, F.col("count")).otherwise(0))
        terms.append(F.coalesce(F.try_divide(2.0 * tp * ap, (pp + ap).cast("double")), F.lit(0.0)))
    weighted = sum(terms[1:], terms[0])
    correct = F.sum(F.when(F.col("l") == F.col("p"), F.col("count")).otherwise(0))
    return conf.agg(F.coalesce(F.try_divide(weighted, n.cast("double")), F.lit(0.0)).alias("weighted_f1"),
                    F.try_divide(correct.cast("double"), n).alias("accuracy"),
                    F.coalesce(n, F.lit(0)).cast("long").alias("n_rows"))


def prediction_classes(df: DataFrame, prediction: str = "prediction") -> DataFrame:
    return df.groupBy(F.col(prediction).cast("int").alias("prediction")).agg(F.count(F.lit(1)).alias("n_rows"))
