"""Join of documents whose sets of word shingles are nearly the same.

All shingles have one global order: rare ones first, then frequent ones by
rising frequency.  Two sets that are similar enough must share a shingle
among the first few of each.  A rare shingle is a signature on its own.  A
frequent one would bring too many documents together, so prefixes that reach
frequent shingles are extended, until the sets must share two frequent
shingles of one hash group, and each such pair is a signature.

Of the documents with one signature, the one with the fewest rare shingles is
the most central and leads the others.  Documents are first compared with the
leader that most of their signatures name, which unites groups of near copies.
Then all documents with one leader are compared that are still in different
groups, in blocks of bounded size: bitmaps rule out most of them, and every
link is checked on whole sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import vectors
from closingbell.llm.blocks import common_shingles, compare, compare_with_leaders, deal, shingle_sets, whole_groups
from closingbell.llm.components import connected_components
from closingbell.llm.store import saved, sized

#: Counters that shingles are hashed to, to tell frequent from rare ones.
COUNTERS = 1 << 20
_SLICE = 1 << 14
#: Classes of set sizes between a size and the least that is similar to it.
SIZE_CLASSES = 4
#: Least size of the bitmaps that rule out pairs.
BITS = 1024
#: Leaders of a document that are named to its blocks, so that pairs are compared under one leader only.
LEADERS = 16
#: Repeated signatures that may be broadcast.
BROADCAST_SIGNATURES = 3_000_000


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """A bit for each hash class of a set, 2 to 4 bits for each shingle of a large one."""
    bits = np.zeros(max(BITS, 2 << len(tokens).bit_length()), bool)
    bits[(tokens >> np.uint64(20)).astype(np.int64) % len(bits)] = True
    return np.packbits(bits)


def _set_rows(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        none = [None] * (COUNTERS // _SLICE)
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
        names = ["doc_id", "n_shingles", "digest", "bits", "slice", "counts"]
        for batch in vectors.batches_of(batches):
            sets = list(shingle_sets(batch, words))
            counts += np.bincount((np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS).astype(np.int32)
            digests = [hashlib.md5(x.tobytes()).digest() if len(x) else None for x in sets]
            blank = [None] * len(sets)
            yield pa.record_batch([pa.array(x, k) for x, k in zip([batch.column("doc_id"), [len(x) for x in sets], digests, [bitmap(x).tobytes() for x in sets], blank, blank], kinds)], names)
        slices = [x.tobytes() for x in np.split(counts, len(none))]
        yield pa.record_batch([pa.array(x, k) for x, k in zip([none, none, none, none, range(len(none)), slices], kinds)], names)

    return rows


def _added(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.int32).astype(np.int64) for x in group.column("counts"))
    return pa.table({"slice": group.column("slice").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """0 for counters that only rare shingles can have made, else a level
    that rises with the logarithm of the count."""
    usual = 8 + 2 * counts.mean()
    return np.where(counts > usual, 1 + 4 * np.log2(np.maximum(counts, 1) / usual), 0).astype(np.uint8)


def signatures(tokens: np.ndarray, levels: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a set, and the side of each.

    Similar sets have a signature in common, on side 0 of the smaller and
    side 1 of the larger one if their classes of sizes differ, else on side 2.

    How many shingles a similar set may lack depends on its size, so frequent
    shingles are signed once for each class of sizes that it may have.  Near
    copies of one text then share frequent signatures only if they are about
    as close to that text as links ask for.
    """
    size = len(tokens)
    level = levels[(tokens & np.uint64(COUNTERS - 1)).astype(np.int64)]
    rare = tokens[level == 0]
    least = math.ceil(size * share - 1e-9)
    found, sides = [rare[: size - least + 1]], [2]
    if len(rare) > size - least:
        return found[0], np.full(len(found[0]), 2, np.int8)
    often = tokens[level > 0]
    often = often[np.lexsort((often, level[level > 0]))]
    step = -math.log(share) / SIZE_CLASSES
    own, low, high = (math.floor(math.log(x) / step + 1e-9) for x in (size, least, math.floor(size / share + 1e-9)))
    for other in range(low, high + 1):
        smallest = max(least, math.ceil(math.exp(step * other) * (1 - 1e-9)))
        missing = size - math.ceil(share / (1 + share) * (size + smallest) - 1e-9)  # at most, in a similar set of that class
        if len(rare) > missing:
            continue
        salt = np.uint64((min(own, other) * 4099 + max(own, other) + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        side = 2 if other == own else int(other < own)
        groups = math.floor(math.exp(step * min(own, other)) / 8)
        if groups < 2:
            found.append(vectors.mix(often[: missing + 1 - len(rare)] ^ salt))
            sides.append(side)
            continue
        some = np.sort(often[: missing + 1 - len(rare) + groups])
        group = (some >> np.uint64(20)) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        some, group = some[order], group[order]
        for apart in range(1, len(some)):
            pair = np.flatnonzero(group[apart:] == group[:-apart])
            if not len(pair):
                break
            found.append(vectors.mix(some[pair] ^ vectors.mix(some[pair + apart] + salt)))
            sides.append(side)
    return np.concatenate(found), np.repeat(np.array(sides, np.int8), [len(x) for x in found])


def _signature_rows(words: int, levels: np.ndarray, share: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.batches_of(batches):
            sets = list(shingle_sets(batch, words))
            rare = np.array([np.count_nonzero(levels[(x & np.uint64(COUNTERS - 1)).astype(np.int64)] == 0) for x in sets], np.int64)
            found, sides = zip(*(signatures(x, levels, share) if len(x) else (x, np.zeros(0, np.int8)) for x in sets))
            ids = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(ids)), "signature": np.concatenate(found).view(np.int64), "side": np.concatenate(sides), "rare": rare[ids], "size": np.array([len(x) for x in sets], np.int64)[ids]})

    return rows


def _folded(bits: list[np.ndarray], width: int) -> np.ndarray:
    return np.bitwise_or.reduce(np.stack(bits).reshape(len(bits), -1, width), axis=1).view(np.uint64)


def may_link(bits: list[np.ndarray], size: np.ndarray, some: np.ndarray, share: float) -> np.ndarray:
    """Whether each set named in ``some`` can be similar to each other one:
    each bit that differs stands for a shingle that one side lacks."""
    widths, out = np.array([len(x) for x in bits]), np.zeros((len(some), len(bits)), bool)
    for width in np.unique(widths[some]).tolist():
        rows = np.flatnonzero(widths[some] == width)
        for other in (width // 2, width, 2 * width):  # similar sets differ by no more
            columns = np.flatnonzero(widths == other)
            if not len(columns):
                continue
            one, two = (_folded([bits[i] for i in x], min(width, other)) for x in (some[rows], columns))
            step = max(1, (1 << 24) // two.nbytes)
            for at in range(0, len(rows), step):
                differ = np.bitwise_count(one[at : at + step, None] ^ two).sum(axis=2, dtype=np.int64)
                x, y = size[some[rows[at : at + step]]][:, None], size[columns]
                near = (differ * (1 + share) <= (x + y) * (1 - share) + 1e-6) & (np.minimum(x, y) >= share * np.maximum(x, y) - 1e-6)
                out[np.ix_(rows[at : at + step], columns)] = near
    return out


def met_before(some: np.ndarray, earlier: list[np.ndarray]) -> np.ndarray:
    """Whether each document named in ``some`` and each other one have an
    earlier leader in common.

    Each list holds the first leaders of a document, up to the present one.
    A pair is thus left to the first leader that both lists name, and pairs
    whose lists have none in common stay where they are."""
    return common_shingles(some, earlier) > 0


def _alike_rows(share: float):
    """Documents that may have a link to another group in their block and
    meet it under no earlier leader."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            bits = [np.frombuffer(x, np.uint8) for x in table.column("bits").to_pylist()]
            size, groups, apart = (table.column(x).to_numpy() for x in ("size", "component", "apart"))
            lists = table.column("earlier").chunk(0)
            starts = lists.offsets.to_numpy()
            earlier = np.split(lists.flatten().to_numpy(), starts[1:-1] - starts[0])
            keep = np.zeros(len(bits), bool)
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                some = np.flatnonzero(apart[low:high])
                if high - low < 2 or not len(some):
                    continue
                alike = may_link(bits[low:high], size[low:high], some, share) & (groups[low + some][:, None] != groups[low:high])
                rows, others = np.flatnonzero(alike.any(axis=1)), np.flatnonzero(alike.any(axis=0))
                if len(rows):
                    both = np.union1d(some[rows], others)
                    before = met_before(np.searchsorted(both, some[rows]), [earlier[low + i] for i in both])
                    alike[np.ix_(rows, both)] &= ~before
                keep[low + some] |= alike.any(axis=1)
                keep[low:high] |= alike.any(axis=0)
            yield from table.select(["block", "doc_id", "component", "apart"]).filter(pa.array(keep)).to_batches()

    return rows


def _open_to_links(rows: DataFrame, share: float) -> DataFrame:
    """Leave out documents that no one of another group under their leader
    is close enough to in size."""
    # Sizes of similar sets are in the same class or in neighbouring ones.
    rows = rows.withColumn("class", F.floor(F.log("size") / (-math.log(share) * (1 + 1e-6))))
    spans = rows.groupBy("node", "class").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    spans = spans.select("node", F.explode(F.expr("sequence(class - 1, class + 1)")).alias("class"), "low", "high")
    spans = saved(spans.groupBy("node", "class").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("node", "class"), "jaccard")
    return rows.join(sized(spans), ["node", "class"], "left_semi").drop("class")


def similar_documents(docs: DataFrame, words: int = 5, share: float = 0.75) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every document.

    Two documents link when their sets of ``words``-word shingles have a
    Jaccard similarity of ``share`` or more; ``component_id`` is the least id
    that links lead to, itself included.  Null and empty texts have no
    shingles and no links.  Rows with one ``doc_id`` count as one document;
    other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    first = saved(docs.mapInArrow(_set_rows(words), "doc_id long, n_shingles long, digest binary, bits binary, slice int, counts binary"), "jaccard")
    sets = first.where("slice is null").select("doc_id", "n_shingles", "digest")
    counts = first.where("slice is not null").select("slice", "counts").groupBy("slice").applyInArrow(_added, "slice int, counts binary")
    counts = sorted(counts.collect())  # COUNTERS numbers, whatever the input
    levels = frequency_levels(np.concatenate([np.frombuffer(x.counts, np.int64) for x in counts]) if counts else np.zeros(COUNTERS))

    equal = saved(sets.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last"), "jaccard")
    copies = saved(sets.join(sized(equal), "digest").where("doc_id > a").select("a", F.col("doc_id").alias("b")), "jaccard")
    single = docs.where("doc_id is not null").join(sized(copies.select(F.col("b").alias("doc_id"))), "doc_id", "left_anti")
    marks = single.mapInArrow(_signature_rows(words, levels, share), "doc_id long, signature long, side byte, rare long, size long")
    # The text with the fewest rare shingles is the closest to what a group of near copies has in common.
    central = F.col("rare") * (1 << 40) + F.col("doc_id").bitwiseAND((1 << 40) - 1)
    shared = marks.groupBy("signature").agg(F.min_by("doc_id", central).alias("leader"), F.min_by("size", central).alias("leader_size"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("side").alias("least"), F.max("side").alias("most"))
    shared = saved(shared.where("low < high and (least = 2 or least < most)").select("signature", "leader", "leader_size"), "jaccard")
    led = marks.select("signature", "doc_id", "size").join(sized(shared, limit=BROADCAST_SIGNATURES), "signature")
    led = saved(led.groupBy("leader", "leader_size", "doc_id", "size").agg(F.count("signature").alias("shared")), "jaccard")

    near = led.where("doc_id <> leader").where(F.least("size", "leader_size") >= share * F.greatest("size", "leader_size") - 1e-9)
    stars = saved(near.groupBy("doc_id", "size").agg(F.max_by("leader", F.struct("shared", -F.col("leader"))).alias("leader")), "jaccard")
    links = compare_with_leaders(docs, stars, words, share)

    groups = sized(saved(connected_components(links).toDF("doc_id", "component"), "jaccard"))
    rows = led.select(F.col("leader").alias("node"), "doc_id", "size").join(groups, "doc_id", "left")
    rows = saved(rows.withColumn("component", F.coalesce("component", "doc_id")), "jaccard")
    rows = saved(_open_to_links(rows, share), "jaccard")
    parts = rows.groupBy("node", "component").agg(F.count("doc_id").alias("n"), F.sum("size").alias("weight"))
    nodes = parts.groupBy("node").agg(
        F.max_by("component", "n").alias("main"), F.sum("n").alias("n"), F.sum("weight").alias("weight"),
        (F.sum("n") - F.max("n")).alias("n_apart"), (F.sum("weight") - F.max_by("weight", "n")).alias("apart_weight"),
    ).where("n_apart > 0")
    rows = saved(rows.join(sized(saved(nodes, "jaccard")), "node").withColumn("apart", F.expr("component <> main")), "jaccard")
    known = rows.groupBy("doc_id").agg(F.slice(F.array_sort(F.collect_set("node")), 1, LEADERS).alias("leaders"))
    known = saved(known.join(first.where("slice is null").select("doc_id", F.col("n_shingles").alias("size"), "bits"), "doc_id"), "jaccard")
    placed = deal(rows).join(known, "doc_id")
    alike = placed.select("block", "doc_id", "component", "apart", "size", "bits", F.expr("filter(leaders, x -> x < node)").alias("earlier")).repartition("block").sortWithinPartitions("block").mapInArrow(_alike_rows(share), "block long, doc_id long, component long, apart boolean")
    links = links.union(compare(docs, saved(alike, "jaccard"), words, share)).union(copies)
    groups = sized(saved(connected_components(links).toDF("doc_id", "component"), "jaccard"))
    return sets.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
