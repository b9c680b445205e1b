"""Intermediate tables in the shared folder, and joins that pick their side by size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.session import run_dir

#: Rows a table may have to be broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


#: Writer settings for tables whose rows hold megabytes each: readers load a whole
#: row group at once, and by default its size is first looked at after 100 rows.
LARGE_ROWS = {"parquet.block.row.count.limit": "1"}


def saved(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write ``df`` below the shared folder, with the writer's ``options``, and
    read it back.

    Cuts the lineage, so lost executors cost no recomputation of earlier
    steps, and gives joins a plain scan on this side, whose hot keys Spark
    can split.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, items: str | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it is small enough.

    Counts its rows, or the elements of the array column ``items``; beyond
    ``limit`` the table is returned as it is and joins shuffle it.
    """
    n = df.agg(F.sum(F.size(items)) if items else F.count(F.lit(1))).first()[0] or 0
    return F.broadcast(df) if n <= limit else df
