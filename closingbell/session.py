"""Session helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  AQE re-plans joins from runtime sizes
# (broadcast only when the measured side is under the threshold) and splits
# skewed shuffle partitions; dates are read and written in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs rely on (all are session-level)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    Stored tables of the query entry points and checkpoints live below it.
    The setting is read from the session; it is never invented here, because
    a machine-local fallback would silently break on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that every "
            "executor can reach (HDFS, object store or a shared mount)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/closingbell/{job}/{uuid.uuid4().hex}"


def per_key_table(df: DataFrame) -> DataFrame:
    """Write a table of one or a few rows per key to the shared folder and read it back.

    A join with a large table then has a plain scan on this side: Spark knows
    its size and broadcasts it if it is small, without a shuffle of the large
    table, and otherwise splits hot keys, which it can't do behind an
    aggregation.
    """
    path = run_dir(df.sparkSession, "per_key")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
