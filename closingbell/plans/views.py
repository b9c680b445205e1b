"""Named tables shared by several jobs of one session.

A job that needs, say, the company inventory asks for the view by name:
when the session already holds it, the cached table is reused through the
catalog; otherwise it is built, cached and registered.  Releasing a view
uncaches and drops only that view, never the rest of the session's cache.
Meant for dimension-sized tables (inventory, client holdings) that several
jobs of a run read; large fact tables are better read again from storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_view(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The temporary view ``name``, built by ``build()`` and cached (memory,
    spilling to disk) on first use; later calls reuse it."""
    if not spark.catalog.tableExists(name):
        build().persist(StorageLevel.MEMORY_AND_DISK).createOrReplaceTempView(name)
    return spark.table(name)


def release_view(spark: SparkSession, name: str) -> bool:
    """Uncache and drop the view ``name``; False when there is none."""
    if not spark.catalog.tableExists(name):
        return False
    spark.catalog.uncacheTable(name)
    return spark.catalog.dropTempView(name)
