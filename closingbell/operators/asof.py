"""As-of join: the last value known on or before a day.

Both sides are laid out in one order, by key, then day, and each value is
carried forward to the days that ask for it.  The order is cut into ranges of
even size, so a key with a long history lies in several tasks; what was last
known at the end of one range is handed to the next through a small table of
one row per range and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.session import per_key_table, shared_dir


def in_ranges(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Days that are asked for (``key, day``) and known values (``key, day,
    value``) in one order, cut into ranges; ``range`` numbers them."""
    shared_dir(asked.sparkSession)
    events = known.select("key", "day", "value").unionByName(asked.select("key", "day"), allowMissingColumns=True)
    # A value of the same day comes before the row that asks for it.
    order = ["key", "day", F.col("value").isNull()]
    # Stored, as the ranges must be the same for all that reads them.
    return events.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint(eager=True)


def last_known(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Return ``key, day, value`` for each distinct ``key, day`` of ``asked``
    that has a value on or before the day: the latest one, however old.

    ``known`` has one non-null value at most for a key and day.  Null keys
    and days match nothing.
    """
    asked = asked.select("key", "day").where("key is not null and day is not null").distinct()
    events = in_ranges(asked, known.where("key is not null and day is not null and value is not null"))
    ends = events.groupBy("range", "key").agg(F.max_by("value", F.when(F.col("value").isNotNull(), F.col("day"))).alias("last"))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = per_key_table(ends.select("range", "key", F.last("last", ignorenulls=True).over(before).alias("carried")))
    so_far = Window.partitionBy("range", "key").orderBy("day", F.col("value").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    filled = events.withColumn("latest", F.last("value", ignorenulls=True).over(so_far)).where("value is null")
    filled = filled.join(ends, ["range", "key"])
    return filled.select("key", "day", F.coalesce("latest", "carried").alias("value")).where("value is not null")
