"""Row numbers of companies that survive from one inventory export to the next.

The numbers given so far are a stored table.  A line that it holds keeps its
number, and lines that no earlier export had are numbered after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from closingbell import schemas
from closingbell.operators.inventory import clean_inventory
from closingbell.operators.numbering import number_rows
from closingbell.session import run_dir
from closingbell.sinks import tables as sinks
from closingbell.sources import files as FL
from closingbell.sources import tables

#: A line of an export: its five texts, and which of several equal lines it is.
LINE = [*schemas.INVENTORY_COLUMNS, "copy"]
NUMBERS = StructType([*(schemas.INVENTORY[c] for c in schemas.INVENTORY_COLUMNS), StructField("copy", LongType()), StructField("_id", LongType())])


def company_exports(files: DataFrame) -> DataFrame:
    """The inventory lines of all company files, by ``export_date``.

    A day's files together are its export.  Of a file that was fetched more
    than once a day the newest that is not empty counts.
    """
    day = F.date_format("fetched_at", "yyyy-MM-dd")
    newest = FL.newest_versions(files.where("kind = 'companies'").withColumn("export_date", day), "export_date")
    lines = FL.parse_files(newest, "companies", ["TICKER"], schemas.COMPANIES.fieldNames())
    return clean_inventory(lines.withColumn("export_date", day), "export_date")


def number_exports(exports: DataFrame, path: str) -> DataFrame:
    """Add ``_id`` to the lines of exports, keeping all numbers stored at
    ``path`` and storing those of new lines.

    New lines are numbered by first export, then by their texts.  Lines that
    are equal in one export are its copies 1, 2 and so on, and each has a
    number of its own.  Running it again with the same lines stores nothing.
    """
    spark = exports.sparkSession
    texts = schemas.INVENTORY_COLUMNS
    # Copies are counted, not ranked, so a line repeated very often needs no task of its own.
    counted = exports.groupBy("export_date", *texts).agg(F.count(F.lit(1)).alias("n"))
    lines = counted.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("n").checkpoint()
    known = sinks.read_stored(spark, path, NUMBERS)
    new = lines.groupBy(*LINE).agg(F.min("export_date").alias("first_export")).join(known, LINE, "left_anti")
    start = known.agg(F.max("_id")).first()[0]
    numbered = number_rows(new, ["first_export", *LINE], name="_id").withColumn("_id", F.col("_id") + (0 if start is None else start + 1))
    sinks.append(numbered.select(*LINE, "_id"), path)
    return lines.join(sinks.read_stored(spark, path, NUMBERS), LINE).select("export_date", "_id", *texts)


def inventory_row_ids_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the exports of a download folder, the first one in a run of its
    own, as daily runs do."""
    path = f"{run_dir(spark, 'inventory_ids')}/numbers"
    exports = company_exports(tables.download_folder(spark, data_dir))
    first = exports.agg(F.min("export_date")).first()[0]
    if first is not None:
        number_exports(exports.where(F.col("export_date") == first), path)
    return number_exports(exports, path)
