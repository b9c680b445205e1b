"""Search for benchmark items in training documents, edited copies included.

Short word n-grams of the items are looked up in every document.  Each one
that an item and a document share is a seed: edits and cuts leave different
parts of an item, so no choice among its n-grams would lead to every copy.
The words around the seeds of one item in one document are aligned with the
item by the Smith-Waterman algorithm, whose score tolerates words that were
changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import vectors
from closingbell.llm.store import saved, sized

#: Bits of the filter that tells which n-grams may be an item's (1 MB).
FILTER_BITS = 1 << 23
_PLAIN = np.ones(256, bool)
_PLAIN[list(b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~""")] = False


def words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words start.
    ASCII punctuation counts as space."""
    buf, bounds = vectors.utf8(batch.column("text"))
    buf = np.where(_PLAIN[buf], buf, np.uint8(32))
    starts, ends, first = vectors.word_spans(buf, bounds)
    return vectors.word_hashes(buf, starts, ends), first


def _item_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.batches_of(batches):
            hashes, first = words(batch)
            grams = vectors.window_hashes(hashes, length).view(np.int64)
            spans = list(zip(first[:-1].tolist(), first[1:].tolist()))
            yield pa.record_batch({
                "item_id": batch.column("item_id"),
                "item": pa.array([hashes[a:b].view(np.int64) for a, b in spans], pa.list_(pa.int64())),
                "grams": pa.array([np.unique(grams[a : max(b - length + 1, a)]) for a, b in spans], pa.list_(pa.int64())),
            })

    return rows


def _filter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter's bytes that hold a bit, with those bits."""
    bits = np.zeros(FILTER_BITS, bool)
    for batch in batches:
        bits[batch.column("gram").to_numpy().view(np.uint64) & np.uint64(FILTER_BITS - 1)] = True
    packed = np.packbits(bits)
    some = np.flatnonzero(packed)
    yield pa.record_batch({"byte": some.astype(np.int32), "bits": packed[some].astype(np.int32)})


def _hit_rows(length: int, around: int, packed: np.ndarray):
    """N-grams of documents that pass the filter, each with the words around
    it; hits in one document that lie close together share their words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed).astype(bool)
        for batch in vectors.batches_of(batches):
            hashes, first = words(batch)
            grams = vectors.window_hashes(hashes, length)
            at = vectors.window_starts(first, length)
            at = at[known[grams[at] & np.uint64(FILTER_BITS - 1)]]
            doc = vectors.owners(first, at)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "at": (at - first[doc]).astype(np.int32),
                "gram": grams[at].view(np.int64),
                "passage": pa.array([hashes[max(p - around, a) : min(p + around, b)].view(np.int64) for p, a, b in zip(at, first[doc], first[doc + 1])], pa.list_(pa.int64())),
            })

    return rows


def align(item: np.ndarray, passage: np.ndarray, differ: float = -1.0, gap: float = -1.0) -> float:
    """The best local alignment's score, 1 for each equal word, as a share of
    the item's length."""
    steps = gap * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.zeros(len(passage) + 1)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, 1.0, differ), row[1:] + gap)
        # A gap in the item costs the same for each word, so the best start of one is a running maximum.
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0.0) - steps) + steps, 0.0)
        best = max(best, float(row.max()))
    return best / max(len(item), 1)


def _score_rows(min_score: float):
    def score(item: np.ndarray, passage: np.ndarray) -> float:
        # The share of the item's words that the passage has is the most an alignment can reach.
        most = np.isin(item, passage).mean()
        return align(item, passage) if most >= min_score else 0.0

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("item"), batch.column("passage"))
            scores = [score(*(x.values.to_numpy() for x in pair)) for pair in pairs]
            yield pa.record_batch([batch.column("doc_id"), batch.column("item_id"), batch.column("at"), pa.array(scores, pa.float64())], ["doc_id", "item_id", "at", "score"])

    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, length: int = 3, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id, item_id, at, score`` for every benchmark item that a
    document holds, exactly or edited, with the best place and its score.

    Every n-gram of ``length`` words that a document shares with an item
    leads to a candidate; those whose alignment reaches ``min_score`` are
    returned.  Items with fewer words than an n-gram and null texts match
    nothing.  Items with equal text are each reported; rows with one
    ``doc_id`` count as one document; other columns are ignored.
    """
    items = saved(benchmark.select("item_id", F.lower("text").alias("text")).where("item_id is not null").mapInArrow(_item_rows(length), "item_id long, item array<long>, grams array<long>"), "leaks")
    grams = saved(items.select("item_id", F.explode("grams").alias("gram")), "leaks")
    longest = items.agg(F.max(F.size("item"))).first()[0] or 0
    packed = np.zeros(FILTER_BITS // 8, np.uint8)
    filled = grams.select("gram").mapInArrow(_filter_rows, "byte int, bits int").groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow()
    packed[filled.column("byte").to_numpy()] = filled.column("bits").to_numpy()

    hits = docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(_hit_rows(length, 2 * longest, packed), "doc_id long, at int, gram long, passage array<long>")
    # One candidate for each stretch of an item's length: its first seed stands for the others.
    stretch = F.floor(F.col("at") / max(longest, 1))
    places = hits.join(sized(grams), "gram").groupBy("doc_id", "item_id", stretch.alias("stretch")).agg(F.min(F.struct("at", "passage")).alias("place"))
    pairs = places.select("doc_id", "item_id", "place.*").join(sized(items.select("item_id", "item")), "item_id")
    scored = pairs.select("doc_id", "item_id", "at", "item", "passage").mapInArrow(_score_rows(min_score), "doc_id long, item_id long, at int, score double")
    best = scored.where(F.col("score") >= min_score).groupBy("doc_id", "item_id").agg(F.max(F.struct("score", -F.col("at"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.col2")).alias("at"), "best.score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(*(spark.read.parquet(f"{data_dir}/{x}.parquet") for x in ("documents", "benchmark")))
