"""Row numbers in a sort order without funnelling rows through one task.

A global ``row_number()`` window (or one per hot group) moves every row of
the group into a single task.  Instead the rows are range-partitioned and
sorted on the numbering keys, each row takes its position inside its
partition, and the per-partition (and per-group) row counts, a table bounded
by partitions + groups, give every partition its offset.  The tagged rows
are checkpointed to the shared folder first, so both the counts and the final
numbers read one fixed layout even if tasks are retried or AQE re-plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.session import shared_dir


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "row_number",
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, ascending on
    ``order_cols`` with nulls first.  Rows equal on all keys take
    consecutive numbers in an unspecified order among themselves."""
    shared_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in [*group_cols, *order_cols]]
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    spans = tagged.groupBy("_pid", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col("_pid").alias("_spid"),
        *[F.col(g).alias(f"_s_{g}") for g in group_cols],
        "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    cond = F.col("_pid") == F.col("_spid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_s_{g}"))
    numbered = tagged.join(spans, cond).withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint")
    )
    return numbered.drop("_pid", "_pos", "_spid", "_first", "_offset", *[f"_s_{g}" for g in group_cols])
