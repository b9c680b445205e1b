"""Removal of every long byte string that the corpus holds more than once.

Suffixes are compared by prefixes of the length that counts.  Comparing all
of them would shuffle every byte's suffix, so they are taken in two parts:

* A sample comes first.  Among the suffixes that start within ``SPAN`` bytes,
  the one with the least hash of its next bytes is in the sample, so equal
  strings have equal samples.  A sampled suffix that is unique rules out all
  strings around it.
* The remaining suffixes form blocks around the sampled ones.  Equal blocks
  are repeats as a whole.  Suffixes are compared one by one only where blocks
  with equal samples differ, which is at the ends of a repeat, and in one
  block of each kind.

Prefixes are compared by 64-bit hashes, grouped over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import vectors
from closingbell.llm.copies import exact_copies
from closingbell.llm.store import saved, sized

SPAN = 128
GRAM = 32
#: Values of all arrays in a table that may be broadcast.
BROADCAST_VALUES = 8_000_000


def _sample(batch: pa.RecordBatch, length: int):
    """Bytes, text bounds, starts of all strings of ``length``, and for each
    the sampled place in it."""
    buf, bounds = vectors.utf8(batch.column("text"))
    starts = vectors.window_starts(bounds, length)
    return buf, bounds, starts, vectors.anchors(vectors.byte_window_hashes(buf, GRAM), starts, SPAN)


def _prefixes(buf: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the bytes that every string around a sampled place has."""
    return vectors.word_hashes(buf, places, places + length - SPAN + 1).view(np.int64)


def _rows(batch: pa.RecordBatch, bounds: np.ndarray, starts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    doc = vectors.owners(bounds, starts)
    return pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(doc)), "start": (starts - bounds[doc]).astype(np.int32)} | columns)


def _sample_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.batches_of(batches):
            buf, bounds, _, places = _sample(batch, length)
            places = np.unique(places)
            yield _rows(batch, bounds, places, hash=_prefixes(buf, places, length))

    return rows


def _known(batch: pa.RecordBatch, hashes: np.ndarray) -> np.ndarray:
    return np.isin(hashes, np.unique(batch.column("hashes").flatten().to_numpy(zero_copy_only=False)))


def _block_rows(length: int):
    """Suffixes around repeated sampled places: the successive starts that
    have one sampled place, and a hash of all their bytes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.batches_of(batches):
            buf, bounds, starts, places = _sample(batch, length)
            places, first, n = np.unique(places, return_index=True, return_counts=True)
            known = _known(batch, hashes := _prefixes(buf, places, length))
            low, n = starts[first[known]], n[known]
            yield _rows(batch, bounds, low, n=n.astype(np.int32), sample=hashes[known], hash=vectors.word_hashes(buf, low, low + n - 1 + length).view(np.int64))

    return rows


def _marked(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Which bytes the batch's ``starts`` and ``sizes`` cover."""
    edges = np.zeros(int(bounds[-1]) + 1, np.int32)
    for i, (starts, sizes) in enumerate(zip(batch.column("starts"), batch.column("sizes"))):
        if starts.is_valid and len(starts):
            low = starts.values.to_numpy(zero_copy_only=False).astype(np.int64) + bounds[i]
            np.add.at(edges, low, 1)
            np.add.at(edges, np.minimum(low + sizes.values.to_numpy(zero_copy_only=False), bounds[i + 1]), -1)
    return np.cumsum(edges[:-1]) > 0


def _suffix_rows(length: int):
    """Every single suffix that starts in the given blocks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.batches_of(batches):
            buf, bounds = vectors.utf8(batch.column("text"))
            starts = np.flatnonzero(_marked(batch, bounds))
            yield _rows(batch, bounds, starts, hash=vectors.word_hashes(buf, starts, starts + length).view(np.int64))

    return rows


def _repeated(table: DataFrame) -> DataFrame:
    """The rows whose hash also stands in another place."""
    ends = [f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("doc_id", "start")]
    some = table.groupBy("hash").agg(*ends).where("min_doc_id < max_doc_id or min_start < max_start")
    return table.join(sized(saved(some.select("hash"), "suffixes")), "hash")


def _runs(table: DataFrame, size: Column) -> DataFrame:
    """``doc_id, starts, sizes``: for each document, where it repeats."""
    pairs = table.groupBy("doc_id").agg(F.collect_list(F.struct("start", size.alias("size"))).alias("runs"))
    return pairs.select("doc_id", F.col("runs.start").alias("starts"), F.col("runs.size").alias("sizes"))


def _merged_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching runs as one."""
    for batch in batches:
        out = []
        for starts, sizes in zip(batch.column("starts"), batch.column("sizes")):
            low = starts.values.to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(low, kind="stable")
            low, high = low[order], np.maximum.accumulate((low + sizes.values.to_numpy(zero_copy_only=False))[order])
            cut = np.flatnonzero(low[1:] > high[:-1])
            out.append((low[np.r_[0, cut + 1]], high[np.r_[cut, len(low) - 1]]))
        kind = pa.list_(pa.int32())
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "starts": pa.array([a for a, _ in out], kind), "sizes": pa.array([b - a for a, b in out], kind)})


def repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Return ``doc_id, starts, sizes``: the runs of UTF-8 bytes covered by
    strings of ``length`` bytes that also start in another place.

    Strings never cross documents; two places in one document count, even
    if they overlap.  ``length`` is at least ``SPAN + GRAM``.  Documents
    without repeats, or with a null id, have no row.
    """
    if length < SPAN + GRAM:
        raise ValueError(f"length must be at least {SPAN + GRAM}")
    runs, merged = "doc_id long, starts array<int>, sizes array<int>", lambda df: saved(df.mapInArrow(_merged_rows, runs), "suffixes")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    copies = exact_copies(docs)
    single = docs.join(sized(copies.select("doc_id")), "doc_id", "left_anti")
    sample = saved(single.mapInArrow(_sample_rows(length), "doc_id long, start int, hash long"), "suffixes")
    known = saved(_repeated(sample).groupBy("doc_id").agg(F.collect_set("hash").alias("hashes")), "suffixes")
    some = single.join(sized(known, "hashes", BROADCAST_VALUES), "doc_id")
    blocks = saved(some.mapInArrow(_block_rows(length), "doc_id long, start int, n int, sample long, hash long"), "suffixes")
    whole = merged(_runs(_repeated(blocks), F.col("n") + (length - 1)))
    # Blocks with one sampled suffix but other bytes around it may share single suffixes; one of each kind tells.
    kinds = saved(blocks.groupBy("sample", "hash").agg(F.min(F.struct("doc_id", "start", "n")).alias("first")), "suffixes")
    mixed = kinds.groupBy("sample").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("sample")
    kinds = saved(_runs(kinds.join(sized(saved(mixed, "suffixes")), "sample").select("first.*"), F.col("n")), "suffixes")
    rest = docs.join(sized(kinds, "starts", BROADCAST_VALUES), "doc_id")
    rest = saved(rest.mapInArrow(_suffix_rows(length), "doc_id long, start int, hash long"), "suffixes")
    rest = merged(_runs(_repeated(rest), F.lit(length)))
    twice = copies.select(F.explode(F.array("doc_id", "first")).alias("doc_id")).distinct()
    twice = twice.selectExpr("doc_id", "array(0) starts", f"array({2**31 - 1}) sizes")
    every = whole.union(rest).union(twice).groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("sizes")).alias("sizes"))
    return saved(every, "suffixes")


def _kept_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.batches_of(batches):
            buf, bounds = vectors.utf8(batch.column("text"))
            gone = _marked(batch, bounds)
            short = np.repeat(np.diff(bounds) < length, np.diff(bounds))
            gone &= ~short  # a copy of a short text holds no such string
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            edges = bounds[:-1][bounds[:-1] < bounds[1:]]
            first[edges] = gone[edges]
            total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][bounds])
            kept = [buf[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": np.diff(bounds), "n_removed": total(gone), "n_spans": total(first), "kept": pa.array(kept, pa.binary())})

    return rows


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also
    starts anywhere else, in the same document included.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` holds the
    remaining bytes, which may split a character.  Strings are judged on the
    input, not on what is left, so every copy goes.  Null texts are empty.
    Rows with one ``doc_id`` count as one document; those with a null id are
    kept whole.  Other columns are ignored; no rows give no rows.
    """
    runs = sized(repeated_bytes(docs, length), "starts", BROADCAST_VALUES)
    kept = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return docs.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(_kept_rows(length), kept)


def suffix_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document, and a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
