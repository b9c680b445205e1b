"""Removal of long word sequences that an earlier document already has.

Windows are compared level by level: windows of half the length are compared
first, at a few places chosen by their content, and only windows around those
that repeat are extended to twice that length and compared again.  At the
full length the search ends, as every longer repeat is a run of such windows.

Every window of ``2 * half`` words holds ``half + 1`` windows of half the
length.  The one with the least hash among them is its anchor.  Equal windows
have equal anchors, so a window whose anchor occurs in one document only
cannot repeat, and only one window in about ``half / 2`` is shuffled at the
first level.  Hashes have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import vectors
from closingbell.llm.copies import exact_copies
from closingbell.llm.store import saved, sized


def _windows(batch: pa.RecordBatch, half: int):
    """For all words of a batch: text bounds in words, the full windows'
    starts, their anchors, and the hashes of words and half windows."""
    buf, bounds = vectors.utf8(batch.column("text"))
    starts, ends, words = vectors.word_spans(buf, bounds)
    hashes = vectors.word_hashes(buf, starts, ends)
    halves = vectors.window_hashes(hashes, half)
    full = vectors.window_starts(words, 2 * half)
    return words, full, vectors.anchors(halves, full, half + 1), hashes, halves


def _anchor_rows(half: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.batches_of(batches):
            words, _, anchors, _, halves = _windows(batch, half)
            at = np.unique(anchors)
            ids = batch.column("doc_id").take(pa.array(vectors.owners(words, at)))
            yield pa.record_batch({"doc_id": ids, "hash": halves[at].view(np.int64)})

    return rows


def _window_rows(half: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.batches_of(batches):
            words, full, anchors, hashes, halves = _windows(batch, half)
            known = np.unique(batch.column("hashes").flatten().to_numpy(zero_copy_only=False))
            at = full[np.isin(halves[anchors].view(np.int64), known)]
            doc = vectors.owners(words, at)
            longer = vectors.window_hashes(hashes, 2 * half)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "start": (at - words[doc]).astype(np.int32),
                "hash": longer[at].view(np.int64),
            })

    return rows


def _run_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [vectors.merged(np.unique(x.values.to_numpy(zero_copy_only=False)), length) for x in batch.column("starts")]
            kind = pa.list_(pa.int32())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "starts": pa.array([r[0] for r in runs], kind), "ends": pa.array([r[1] for r in runs], kind)})

    return rows


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``doc_id, starts, ends``: runs of words (end exclusive) covered
    by windows of ``min_words`` that also start in a document with a smaller
    id.  ``min_words`` must be even.  Copies of a whole text are one run
    from 0 to 2**31 - 1; null texts and texts without repeats have no row.
    """
    if min_words % 2:
        raise ValueError("min_words must be even")
    half, docs = min_words // 2, docs.select("doc_id", "text").where("doc_id is not null")
    copies = exact_copies(docs)
    marks = saved(docs.mapInArrow(_anchor_rows(half), "doc_id long, hash long"), "substrings")
    marks = marks.join(sized(copies), "doc_id", "left_anti")
    repeated = marks.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    candidates = marks.join(saved(repeated.select("hash"), "substrings"), "hash")
    candidates = saved(candidates.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes")), "substrings")
    windows = docs.join(sized(candidates, "hashes"), "doc_id").mapInArrow(_window_rows(half), "doc_id long, start int, hash long")
    windows = saved(windows, "substrings")
    firsts = windows.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    hits = windows.join(saved(firsts.select("hash", "low"), "substrings"), "hash").where("doc_id > low")
    runs = hits.groupBy("doc_id").agg(F.collect_list("start").alias("starts")).mapInArrow(_run_rows(min_words), "doc_id long, starts array<int>, ends array<int>")
    whole = copies.selectExpr("doc_id", "array(0) starts", f"array({2**31 - 1}) ends")
    return saved(runs.unionByName(whole), "substrings")


def _kept_rows(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.batches_of(batches):
            buf, bounds = vectors.utf8(batch.column("text"))
            first, last, words = vectors.word_spans(buf, bounds)
            n = np.diff(words)
            keep = np.ones(len(first), bool)
            marked = np.flatnonzero(pc.is_valid(batch.column("starts")).to_numpy(zero_copy_only=False))
            for i in marked:
                if n[i] >= min_words:
                    for a, b in zip(batch.column("starts")[i].as_py(), batch.column("ends")[i].as_py()):
                        keep[words[i] + a : min(words[i] + b, words[i + 1])] = False
            texts = []
            for i in range(batch.num_rows):
                mine = slice(words[i], words[i + 1])
                spans = zip(first[mine][keep[mine]].tolist(), last[mine][keep[mine]].tolist())
                texts.append(_joined(buf, bounds[i], list(spans)))
            removed = np.diff(np.r_[0, np.cumsum(~keep)][words])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": n, "n_removed": removed, "kept": pa.array(texts, pa.string())})

    return rows


def _joined(buf: np.ndarray, base: int, spans: list[tuple[int, int]]) -> bytes:
    data = buf.tobytes() if len(spans) == 0 else buf[spans[0][0] : spans[-1][1]].tobytes()
    low = spans[0][0] if spans else base
    return b" ".join([data[a - low : b - low] for a, b in spans])


def remove_repeated_words(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove each word covered by a window of ``min_words`` words whose
    sequence also starts in a document with a smaller ``doc_id``.

    Returns ``doc_id, n_words, n_removed, kept``: the remaining words joined
    by single spaces.  Windows are judged on the input, not on what is left.
    Null and empty texts have no words.  Rows with one ``doc_id`` count as
    one document; those with a null id are kept whole.  Other columns are
    ignored; an empty table gives an empty result.
    """
    runs = sized(repeated_runs(docs, min_words), "starts")
    return docs.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(
        _kept_rows(min_words), "doc_id long, n_words long, n_removed long, kept string"
    )


def substring_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
