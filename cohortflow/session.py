"""Session settings and the shared work folder.

Jobs that write tables (cohort lists, label and feature tables, model bundles,
streaming checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so written tables
survive the loss of any executor.  Only a local session may fall back to a fresh
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  AQE re-plans joins at run time and splits skewed
# partitions; aggregate push-down answers min/max/count from parquet footers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "cohortflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for k, v in RECOMMENDED_CONF.items():
        if k in ("spark.sql.session.timeZone",):
            continue
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings of a session that already runs
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder, which is then set as the
    session's checkpoint folder.  A cluster session without it is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="cohortflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint root for one run of job ``name``."""
    path = f"{checkpoint_root(spark)}/cohortflow/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder, for
    inputs that are scanned several times (iterative fits, sequential trims)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


ROWS_A_PARTITION = 1_000_000


def enough_partitions(spark: SparkSession, n_rows: int) -> int:
    """The session's number of shuffle partitions, or as many as keep each of them near ``ROWS_A_PARTITION`` rows, so that a
    task needs no more memory when the input grows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROWS_A_PARTITION))


def spread(df: DataFrame, n_rows: int, *columns: str) -> DataFrame:
    """``df`` with its ``n_rows`` rows dealt out by ``columns`` in enough partitions; where the session's number is enough,
    small ones may still be joined."""
    needed = enough_partitions(df.sparkSession, n_rows)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(needed, *columns) if needed > usual else df.repartition(*columns)
