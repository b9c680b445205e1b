"""Groups of documents with the same text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.store import saved


def exact_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return ``doc_id, first`` for every document whose text also stands
    under a smaller id, ``first`` being the smallest one.

    ``text`` is the SQL expression that must be equal; null texts have no
    copies.  The first ids are reduced before the shuffle and stored, so a
    group that holds a third of all rows is split in the join.
    """
    names = saved(docs.select("doc_id", F.expr(f"md5(cast({text} as binary))").alias("digest")).where("doc_id is not null and digest is not null"), "copies")
    firsts = names.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    firsts = saved(firsts.select("digest", "first"), "copies")
    return saved(names.join(firsts, "digest").where("doc_id > first").select("doc_id", "first"), "copies")
