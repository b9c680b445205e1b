"""Stored tables as distributed writes.

Tables are folders of Parquet (or JSON) files.  Keyed tables are partitioned
by the hash of a key column (``ticker_key`` for prices, ``dir_ticker`` for
option contracts) into a fixed number of folders, so the number of files does
not grow with the number of keys.  The key is stored as it is: text such as
``BRK B``, ``^GS+P`` or ``0700`` survives partitioning unchanged.

Replacing by key uses dynamic partition overwrite: Spark stages the new files
and swaps in only the partitions that hold a refreshed key when the job
commits, so a stopped job leaves the previous partitions in place and a rerun
of the same batch gives the same table.  The other keys of those partitions
are written again with the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from closingbell.session import per_key_table, run_dir, shared_dir

#: Folders of a keyed table, and the column that names them.
PARTS = 64
PART = "key_part"


class DuplicateKeyError(ValueError):
    """A batch holds the same key twice; nothing was written."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _part(key: str) -> Column:
    """The partition of a key; null has one too."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(PARTS)).cast("int")


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key_col: str | None = None,
    fmt: str = "parquet",
    keep: str | None = None,
) -> DataFrame:
    """Read a stored table with its declared schema; an absent table reads
    as empty.  The key column (``key_col``, or ``keep`` to keep it) is
    typed as text; ``key_col`` is dropped after the read."""
    stored_key = keep or key_col
    full = schema
    if stored_key and stored_key not in schema.fieldNames():
        full = StructType(list(schema.fields) + [StructField(stored_key, StringType(), True)])
    if not table_exists(spark, path):
        return spark.createDataFrame([], full if keep else schema)
    df = spark.read.schema(full).format(fmt).option("basePath", path).load(path)
    extra = [keep] if keep and keep not in schema.fieldNames() else []
    return df.select(*schema.fieldNames(), *extra)


def check_unique(batch: DataFrame, key: str = "_id") -> None:
    """Refuse a batch with a repeated key before anything is written."""
    repeated = batch.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise DuplicateKeyError(f"batch repeats {key}; refusing to write")


def append(batch: DataFrame, path: str, key_col: str | None = None, key_expr: str | None = None, fmt: str = "parquet") -> None:
    """Append rows, leaving existing rows alone; writing twice doubles them."""
    with _without_sort(batch.sparkSession):
        _writer(batch, key_col, key_expr).mode("append").format(fmt).save(path)


def append_new(batch: DataFrame, path: str, source: str) -> int:
    """Append the rows of those sources (values of the column ``source``)
    that the table holds no row of yet; returns how many sources are new.
    Repeating the call adds nothing."""
    spark = batch.sparkSession
    shared_dir(spark)  # names the folder of checkpoints
    if table_exists(spark, path):
        batch = batch.join(spark.read.parquet(path).select(source).distinct(), source, "left_anti").select(batch.columns)
    batch = batch.checkpoint()
    added = batch.select(source).distinct().count()
    if added:
        append(batch, path)
    return added


@contextmanager
def _without_sort(spark: SparkSession) -> Iterator[None]:
    """Writes within this block keep a file open for each partition of a keyed
    table.  Otherwise each task sorts its rows by partition first, and holds
    them all in memory for that; stored rows that repeat take up so little
    room in files that one task can read very many of them."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, PARTS)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def replace_all(batch: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Fully replace a table; repeating the write leaves the same table."""
    batch.write.mode("overwrite").format(fmt).save(path)


def _keyed(batch: DataFrame, key_col: str, key_expr: str | None) -> DataFrame:
    keyed = batch.withColumn(key_col, F.col(key_expr or key_col)).withColumn(PART, _part(key_col))
    # Rebalance clusters each partition's rows into few files, and lets AQE
    # split one that holds a large share of the batch over several tasks.
    return keyed.hint("rebalance", PART)


def _writer(batch: DataFrame, key_col: str | None, key_expr: str | None):
    if key_col is None:
        return batch.write
    return _keyed(batch, key_col, key_expr).write.partitionBy(PART)


def _swap_in(rows: DataFrame, path: str, fmt: str) -> None:
    """Replace the table's partitions that ``rows`` has rows for."""
    with _without_sort(rows.sparkSession):
        (
            rows.write.partitionBy(PART)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .format(fmt)
            .save(path)
        )


def _replace_exact(
    batch: DataFrame, path: str, key_col: str, refreshed: DataFrame, key_expr: str | None, fmt: str
) -> None:
    """Write the batch and the kept rows of its partitions straight to the table."""
    spark = batch.sparkSession
    rows = _keyed(batch, key_col, key_expr)
    if table_exists(spark, path):
        keys = per_key_table(refreshed.toDF("_key").distinct())
        parts = [r[0] for r in keys.select(_part("_key")).distinct().collect()]  # PARTS rows at most
        stored = read_stored(spark, path, rows.schema, fmt=fmt).where(F.col(PART).isin(parts))
        rows = rows.unionByName(stored.join(keys, F.col(key_col).eqNullSafe(F.col("_key")), "left_anti"))
    _swap_in(rows, path, fmt)


def replace_keys(
    batch: DataFrame,
    path: str,
    key_col: str,
    refreshed: DataFrame | Iterable[str],
    key_expr: str | None = None,
    unique: str | None = "_id",
    fmt: str = "parquet",
    exact: bool = False,
) -> list[str]:
    """Replace the stored rows of every refreshed key with the batch.

    Keys absent from ``refreshed`` are untouched; a refreshed key with no
    batch rows is cleared.  ``refreshed`` must come from the inputs (the
    files or lines read), never from the batch, or emptied keys would be
    missed.  Returns the keys that were cleared.

    The batch is computed once, into a staging folder below the shared
    folder, already laid out by partition.  The uniqueness check and the set
    of written keys then read only their columns of it, and the swap into
    the table copies staged files, and the kept rows of the partitions
    concerned, without a shuffle.  Because the batch is fully written before
    the table is touched, a batch may be built from the very table it
    replaces, and a failure while building it leaves the table as it was.

    ``exact`` says that the batch has rows of every refreshed key and of no
    other, so none is cleared.  Such a batch, if its uniqueness needs no check
    either, is not staged: nothing has to be known of it before it is written,
    and the overwrite itself swaps files in only after all rows are written.
    """
    if exact and unique is None:
        _replace_exact(batch, path, key_col, refreshed, key_expr, fmt)
        return []
    spark = batch.sparkSession
    staged_path = run_dir(spark, "staging")
    with _without_sort(spark):
        _writer(batch, key_col, key_expr).mode("errorifexists").format(fmt).save(staged_path)
    try:
        columns = [f for f in batch.schema if f.name != key_col]
        layout = StructType([*columns, StructField(key_col, StringType()), StructField(PART, IntegerType())])
        staged = read_stored(spark, staged_path, layout, fmt=fmt)
        if unique:
            check_unique(staged.select(unique), unique)
        if not isinstance(refreshed, DataFrame):
            refreshed = spark.createDataFrame([(k,) for k in refreshed], "key string")
        written = staged.select(F.col(key_col).alias("_key")).distinct().withColumn("_written", F.lit(True))
        refreshed = refreshed.toDF("_key").distinct().withColumn("_written", F.lit(False))
        keys = per_key_table(written.unionByName(refreshed).groupBy("_key").agg(F.max("_written").alias("_written")))
        emptied = [r[0] for r in keys.where(~F.col("_written")).select("_key").collect()]
        bare = set()
        if table_exists(spark, path):
            parts = dict(keys.groupBy(_part("_key")).agg(F.max("_written")).collect())  # PARTS rows at most
            stored = read_stored(spark, path, layout, fmt=fmt).where(F.col(PART).isin(list(parts)))
            kept = stored.join(keys, F.col(key_col).eqNullSafe(F.col("_key")), "left_anti")
            unwritten = F.col(PART).isin([part for part, has_rows in parts.items() if not has_rows])
            before, after = ({r[0] for r in x.where(unwritten).select(PART).distinct().collect()} for x in (stored, kept))
            bare = before - after
            staged = staged.unionByName(kept)
        _swap_in(staged, path, fmt)
        # A partition left without rows is not in the batch: it is overwritten by itself.
        for part in bare:
            nothing = spark.createDataFrame([], StructType(layout.fields[:-1]))
            nothing.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{PART}={part}")
    finally:
        _remove(spark, staged_path)
    return emptied


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the same call."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def delete_key(spark: SparkSession, path: str, key_col: str, key: str | None, fmt: str = "parquet") -> bool:
    """Remove every stored row of one key; returns whether there were any.
    Only the partition that holds the key is written again."""
    part = spark.range(1).select(F.lit(key).cast("string").alias("_key")).select(_part("_key")).first()[0]
    folder = f"{path.rstrip('/')}/{PART}={part}"
    if not table_exists(spark, folder):
        return False
    stored = spark.read.format(fmt).load(folder)
    if stored.where(F.col(key_col).eqNullSafe(F.lit(key))).isEmpty():
        return False
    replace_keys(stored.limit(0), path, key_col, [key], unique=None, fmt=fmt)
    return True
