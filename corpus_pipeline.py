"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept.  All but the last return the columns of
``documents``; every result is written to the shared folder and read back.

Documents are told apart by ``doc_id``: rows that share one stay or go
together, and rows without one are never dropped.  Secrets are redacted in
each row by its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.llm.decontaminate import find_leaks
from closingbell.llm.jaccard_join import similar_documents
from closingbell.llm.packing import pack_documents
from closingbell.llm.quality_rules import judge, labelled_good
from closingbell.llm.secrets import redact
from closingbell.llm.store import saved, sized


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``."""
    return docs.join(sized(saved(dropped.select("doc_id").distinct(), "pipeline")), "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, judge(docs, labelled_good(spark, data_dir)).where("not kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    return _without(docs, similar_documents(docs).where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited ones included."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "pipeline")
    return docs
