"""Comparison of documents on whole shingle sets, in blocks of bounded size.

A node is any number of documents that may be similar.  Those outside the
group of its main document are ``apart``; they are compared with all others
of the node.  The documents of a node are dealt to blocks, each compared in
one go within a task, so that no pair is ever a row unless it is a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm import vectors
from closingbell.llm.store import saved, sized

#: Documents that are compared with each other at once, and their shingles.
#: Near copies stay together however often they branch, so nodes are compared as soon as tokens make that cheap.
BLOCK = 4000
BLOCK_SHINGLES = 8_000_000


def shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  ASCII letters count
    as lower case; a text with fewer words is one shingle."""
    buf, bounds = vectors.utf8(batch.column("text"))
    buf = vectors.LOWER[buf]
    starts, ends, first = vectors.word_spans(buf, bounds)
    hashes = vectors.word_hashes(buf, starts, ends)
    grams = vectors.window_hashes(hashes, words)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if 0 < high - low < words:
            yield vectors.mix(vectors.window_hashes(hashes[low:high], high - low) + np.uint64(high - low))
        else:
            yield np.unique(grams[low : max(high - words + 1, low)])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut rows that are sorted by ``key`` into tables of whole groups, each
    with the bounds of its groups."""
    held: list[pa.RecordBatch] = []

    def table() -> tuple[pa.Table, np.ndarray]:
        whole = pa.Table.from_batches(held).combine_chunks()
        keys = whole.column(key).to_numpy()
        return whole, np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))  # of the last group, which may go on
        if held and held[-1].column(key)[-1].as_py() == keys[0]:
            if start:
                held.append(batch.slice(0, start))
        elif held:
            yield table()
            held = [batch.slice(0, start)] if start else []
        elif start:
            held = [batch.slice(0, start)]
        if start and held:
            yield table()
            held = []
        held.append(batch.slice(start))
    if held:
        yield table()


def common_shingles(some: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set named in ``some`` has in common with each other one of ``sets``."""
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.flatnonzero(np.bincount(codes) > 1)
    place = np.full(len(names), -1, np.int64)
    place[often] = np.arange(len(often))
    columns, row = place[codes], np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    row, columns = row[columns >= 0], columns[columns >= 0]
    order = np.argsort(columns, kind="stable")
    row, columns = row[order], columns[order]
    out = np.zeros((len(some), len(sets)), np.float32)
    for low in range(0, len(often), 2048):
        a, b = np.searchsorted(columns, [low, low + 2048])
        has = np.zeros((len(sets), min(2048, len(often) - low)), np.float32)
        has[row[a:b], columns[a:b] - low] = 1
        out += has[some] @ has.T
    return out


def _spanning(pairs: np.ndarray, groups: np.ndarray) -> list[int]:
    """The pairs (rows of two places) that unite groups not united before."""
    root: dict = {}

    def find(x):
        while x in root:
            x = root[x]
        return x

    used = []
    for i, (x, y) in enumerate(groups[pairs].tolist()):
        x, y = find(x), find(y)
        if x != y:
            root[max(x, y)] = min(x, y)
            used.append(i)
    return used


def _link_rows(share: float):
    """Links that unite groups within each block, found on whole sets."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            ids, groups, apart = (table.column(x).to_numpy() for x in ("doc_id", "component", "apart"))
            data, found = table.column("data"), [np.zeros((0, 2), np.int64)]
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                some = low + np.flatnonzero(apart[low:high])
                if high - low < 2 or not len(some):
                    continue
                sets = [np.frombuffer(data[i].as_buffer(), np.uint64) for i in range(low, high)]
                size = np.array([len(x) for x in sets])
                common = common_shingles(some - low, sets)
                linked = common >= share * (size[some - low][:, None] + size - common) - 1e-9
                pairs = np.argwhere(linked & (groups[some][:, None] != groups[low:high]))
                pairs = np.stack([some[pairs[:, 0]], low + pairs[:, 1]], axis=1)
                # One pair for each two groups is enough.
                _, first = np.unique(np.sort(groups[pairs], axis=1), axis=0, return_index=True)
                found.append(pairs[first][_spanning(pairs[first], groups)])
            found = ids[np.concatenate(found)]
            yield pa.record_batch({"a": found[:, 0], "b": found[:, 1]})

    return rows


def _set_rows(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.batches_of(batches):
            data = pa.array([x.tobytes() for x in shingle_sets(batch, words)], pa.binary())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "places": batch.column("places"), "data": data})

    return rows


def compare(docs: DataFrame, placed: DataFrame, words: int, share: float) -> DataFrame:
    """Compare the documents of each block (``block, doc_id, component,
    apart``): those ``apart`` with all that are in another component."""
    kind = "array<struct<block:long,component:long,apart:boolean>>"
    places = saved(placed.groupBy("doc_id").agg(F.collect_list(F.struct("block", "component", "apart")).cast(kind).alias("places")), "blocks")
    sets = docs.join(sized(places, "places"), "doc_id").select("doc_id", "text", "places").mapInArrow(_set_rows(words), f"doc_id long, places {kind}, data binary")
    rows = sets.select("doc_id", F.explode("places").alias("place"), "data").select("place.*", "doc_id", "data")
    return saved(rows.repartition("block").sortWithinPartitions("block").mapInArrow(_link_rows(share), "a long, b long"), "blocks")


def deal(rows: DataFrame) -> DataFrame:
    """Deal the documents of each node to blocks of bounded size, such that
    each one that is ``apart`` meets all others in a block."""
    blocks = lambda n, size: F.ceil(F.greatest(F.col(n) / BLOCK, F.col(size) / BLOCK_SHINGLES, F.lit(1))).cast("int")
    return rows.withColumns({"g": blocks("n", "weight"), "h": blocks("n_apart", "apart_weight")}).withColumns({
        "i": F.expr("pmod(xxhash64(doc_id, 1), h)"), "j": F.expr("pmod(xxhash64(doc_id, 2), g)"),
    }).select("node", "doc_id", "component", "apart", F.explode(F.expr("""array_distinct(concat(
        transform(sequence(0, h - 1), x -> xxhash64(node, x, j)),
        if(apart, transform(sequence(0, g - 1), x -> xxhash64(node, i, x)), cast(array() as array<bigint>))))""")).alias("block"))


def compare_with_leaders(docs: DataFrame, stars: DataFrame, words: int, share: float) -> DataFrame:
    """Links between documents and their leaders (``doc_id, size, leader``)."""
    around = stars.groupBy("leader").agg(F.count("doc_id").alias("n"), F.sum("size").alias("weight"))
    around = saved(around.withColumn("g", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("weight") / BLOCK_SHINGLES)).cast("int")), "blocks")
    star = lambda i: F.xxhash64("leader", i).alias("block")
    placed = stars.join(sized(around.select("leader", "g")), "leader").select(star(F.expr("pmod(xxhash64(doc_id), g)")), "doc_id", F.col("doc_id").alias("component"), F.lit(False).alias("apart"))
    placed = placed.union(around.select("leader", F.explode(F.expr("sequence(0L, g - 1L)")).alias("i")).select(star(F.col("i")), "leader", "leader", F.lit(True)))
    return compare(docs, placed, words, share)
