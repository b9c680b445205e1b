"""Near-duplicate search by chosen paths through minwise tokens.

Every document has a fixed number of minwise tokens: the least shingles of its
set under as many hash functions.  Two sets agree in a token with a
probability equal to their similarity.  A tree starts with all documents and
branches them: each node selects a few of the tokens, and documents that have
the same one go to the same child.  Nodes that are small are compared
exhaustively, larger ones branch again.  Similar documents meet in one tree
with a known probability at least, however deep it gets, and independent trees
are repeated until the target recall is reached.

Groups of near copies never get small that way.  So the most central document
of each node is compared with the others first.  What follows only looks for
links between groups: the documents of a node that are not in the group of
its central document are compared with all of it, in blocks of bounded size.

Minwise tokens only rule out pairs; every link is confirmed on whole sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import blocks, vectors
from closingbell.llm.blocks import compare, compare_with_leaders, deal, shingle_sets, whole_groups
from closingbell.llm.components import connected_components
from closingbell.llm.store import saved, sized

TOKENS = 64
#: Tokens that each node selects.
BRANCHES = 2
DEPTH = 6
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)


def trees_for(recall: float, share: float) -> int:
    """Trees after which two sets of similarity ``share`` have met in a node
    with a probability of ``recall``."""
    met = 1.0
    for _ in range(DEPTH):
        met = 1 - (1 - share * met) ** BRANCHES
    return min(math.ceil(math.log(1 - recall) / math.log(1 - met)), TOKENS // BRANCHES)


def minwise_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """One row of tokens for each set; those of empty sets are 0."""
    out = np.zeros((len(sets), TOKENS), np.uint32)
    full = np.flatnonzero([len(x) > 0 for x in sets])
    if len(full):
        values = np.concatenate([sets[i] for i in full])
        starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
        for i, factor in enumerate(_FACTORS):
            # The low half tells tokens apart, the whole value orders them.
            out[full, i] = np.minimum.reduceat(values * factor, starts).astype(np.uint32)
    return out


def _sketch_rows(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.batches_of(batches):
            sets = list(shingle_sets(batch, words))
            digests = [hashlib.md5(x.tobytes()).digest() if len(x) else None for x in sets]
            tokens = [x.tobytes() for x in minwise_tokens(sets)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(x) for x in sets], pa.int64()), "digest": pa.array(digests, pa.binary()), "tokens": pa.array(tokens, pa.binary())})

    return rows


def _alike_rows(share: float):
    """Documents whose tokens allow a link to another group in their block."""
    least = TOKENS * share - 5 * math.sqrt(TOKENS * share * (1 - share))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
            groups, apart = table.column("component").to_numpy(), table.column("apart").to_numpy()
            keep = np.zeros(len(tokens), bool)
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                some = low + np.flatnonzero(apart[low:high])
                if high - low < 2 or not len(some):
                    continue
                equal = np.zeros((len(some), high - low), np.uint8)
                for one, two in zip(tokens[some].T, tokens[low:high].T):
                    equal += one[:, None] == two
                alike = (equal >= least) & (groups[some][:, None] != groups[low:high])
                keep[some] |= alike.any(axis=1)
                keep[low:high] |= alike.any(axis=0)
            yield from table.select(["block", "doc_id", "component", "apart"]).filter(pa.array(keep)).to_batches()

    return rows


def near_duplicates(docs: DataFrame, words: int = 4, share: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents link when their sets of ``words``-word shingles have a
    Jaccard similarity of ``share`` or more; ``component_id`` is the least id
    that links lead to, itself included, and only that document is ``kept``.
    A link is found with a probability of ``recall`` at least; equal sets
    always are.  Null and empty texts have no shingles and no links.  Rows
    with one ``doc_id`` count as one document; other columns are ignored; no
    rows give no rows.
    """
    docs = docs.select("doc_id", "text")
    every = saved(docs.mapInArrow(_sketch_rows(words), "doc_id long, n_shingles long, digest binary, tokens binary"), "paths")
    sets = every.where("digest is not null and doc_id is not null")
    equal = saved(sets.groupBy("digest").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last").select("digest", "a"), "paths")
    copies = saved(sets.select("doc_id", "digest").join(sized(equal), "digest").where("doc_id > a").select("a", F.col("doc_id").alias("b")), "paths")
    single = sets.join(sized(copies.select(F.col("b").alias("doc_id"))), "doc_id", "left_anti").select("doc_id", F.col("n_shingles").alias("size"), "tokens")

    first = trees_for(recall, share) * BRANCHES
    rows = single.select("doc_id", "size", F.explode(F.expr(f"transform(sequence(0, {first - 1}), i -> xxhash64(i, substring(tokens, 4 * i + 1, 4)))")).alias("node"))
    nodes = saved(rows.groupBy("node").agg(F.count("doc_id").alias("n")).where("n > 1"), "paths")
    rows = saved(rows.join(sized(nodes), "node"), "paths")

    # The document whose tokens most others share is the closest to what a group has in common.
    central = saved(rows.groupBy("doc_id").agg(F.sum("n").alias("central")), "paths")
    rows = saved(rows.drop("n").join(sized(central), "doc_id"), "paths")
    leaders = saved(rows.groupBy("node").agg(F.max(F.struct("central", "doc_id")).alias("leader")), "paths")
    stars = rows.join(sized(leaders), "node").where("doc_id <> leader.doc_id").groupBy("doc_id", "leader").agg(F.count("node").alias("shared"), F.first("size").alias("size"))
    # Similar sets share more nodes than that, and the others are found below.
    stars = saved(stars.where(F.col("shared") >= first * share / 2).groupBy("doc_id").agg(F.max(F.struct("shared", "leader")).leader.doc_id.alias("leader"), F.first("size").alias("size")), "paths")
    links = compare_with_leaders(docs, stars, words, share)

    groups = sized(saved(connected_components(links).toDF("doc_id", "component"), "paths"))
    rows = rows.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    for depth in range(DEPTH):
        rows = saved(rows, "paths")
        nodes = rows.groupBy("node").agg(F.count("doc_id").alias("n"), F.sum("size").alias("weight"), F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.struct("central", "doc_id", "component")).component.alias("main"))
        nodes = saved(nodes.where("low < high").drop("low", "high"), "paths")
        rows = saved(rows.join(sized(nodes), "node").withColumn("apart", F.expr("component <> main")).drop("main"), "paths")
        others = saved(rows.where("apart").groupBy("node").agg(F.count("doc_id").alias("n_apart"), F.sum("size").alias("apart_weight")), "paths")
        rows = rows.join(sized(others), "node")
        large = F.lit(depth < DEPTH - 1) & (F.col("n_apart") > blocks.BLOCK)
        placed = deal(rows.where(~large)).join(single.select("doc_id", "tokens"), "doc_id")
        alike = placed.select("block", "doc_id", "component", "apart", "tokens").repartition("block").sortWithinPartitions("block").mapInArrow(_alike_rows(share), "block long, doc_id long, component long, apart boolean")
        links = links.union(compare(docs, saved(alike, "paths"), words, share))
        rows = saved(rows.where(large).select("doc_id", "size", "central", "component", "node"), "paths")
        if rows.isEmpty():
            break
        child = f"transform(sequence(1, {BRANCHES}), i -> pmod(xxhash64(node, i), {TOKENS}))"
        rows = rows.join(single.select("doc_id", "tokens"), "doc_id").withColumn("place", F.explode(F.expr(child)))
        rows = rows.withColumn("node", F.expr("xxhash64(node, place, substring(tokens, cast(4 * place + 1 as int), 4))")).drop("place", "tokens")

    groups = sized(saved(connected_components(links.union(copies)).toDF("doc_id", "component"), "paths"))
    component = F.coalesce("component", "doc_id")
    return every.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
