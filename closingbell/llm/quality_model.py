"""Text quality scores by a support vector machine on naive Bayes features.

The features of a text say which byte trigrams it holds, and whether words
follow their own like.  Each is scaled by the logarithm of how much likelier
it is in good texts than in bad ones, counted over all labelled texts, and a
linear model with hinge loss is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import vectors
from closingbell.llm.store import saved, sized

FEATURES = 1 << 16
#: Labelled texts the linear model is fitted on.  The ratios use all of them.
FIT_ROWS = 10_000


def _indicators(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """For each text, the sorted numbers of its features."""
    buf, bounds = vectors.utf8(batch.column("text"))
    wide = np.zeros(len(buf) + 2, np.uint32)
    wide[: len(buf)] = buf
    grams = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)
    starts, ends, words = vectors.word_spans(buf, bounds)
    hashes = vectors.word_hashes(buf, starts, ends)
    same = np.zeros(len(hashes) + 2, bool)
    same[1 : len(hashes)] = hashes[1:] == hashes[:-1]
    seen = np.zeros(FEATURES, bool)
    for i in range(batch.num_rows):
        seen[:] = False
        seen[grams[bounds[i] : max(bounds[i + 1] - 2, bounds[i])]] = True
        again = same[words[i] + 1 : max(words[i + 1], words[i] + 1)]
        seen[0] = bool(np.any(again[1:] & again[:-1]))
        yield np.flatnonzero(seen)


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in vectors.batches_of(batches):
        for label, features in zip(batch.column("label").to_pylist(), _indicators(batch)):
            counts[label, features] += 1
    some = np.flatnonzero(counts.sum(0))
    yield pa.record_batch({"feature": some.astype(np.int32), "bad": counts[0, some], "good": counts[1, some]})


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in vectors.batches_of(batches):
        features = [x.astype("<u2").tobytes() for x in _indicators(batch)]
        yield pa.record_batch({"label": batch.column("label"), "features": pa.array(features, pa.binary())})


def fit_hinge(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model with hinge loss.

    Each step solves the dual problem for one text: its multiplier stays
    between 0 and ``cost``, weighted so that both classes count the same.
    A text's features are scaled by ``ratios`` and to unit length.
    """
    weights, bias, order = np.zeros(len(ratios)), 0.0, np.random.Generator(np.random.PCG64(1))
    values = [(v := ratios[x]) / (np.linalg.norm(v) or 1.0) for x in rows]
    signs, alpha = np.where(labels == 1, 1.0, -1.0), np.zeros(len(rows))
    limit = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) * cost
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = min(max(alpha[i] - slope / 2, 0.0), limit[i]) - alpha[i]  # features and bias have length 1 each
            if step:
                alpha[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
    return weights, bias


def _score_rows(ratios: np.ndarray, weights: np.ndarray, bias: float, boundary: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled, squares = weights * ratios, ratios**2
        for batch in vectors.batches_of(batches):
            margins = [bias + scaled[x].sum() / (squares[x].sum() ** 0.5 or 1.0) for x in _indicators(batch)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": 1 / (1 + (1 / boundary - 1) * np.exp(-2 * np.array(margins, float)))})

    return rows


def score_quality(docs: DataFrame, labelled: DataFrame, fit_rows: int = FIT_ROWS, boundary: float = 0.3) -> DataFrame:
    """Return ``doc_id, score`` for every document, 0 (bad) to 1 (good); the
    model's border between the classes has the score ``boundary``.

    ``labelled`` has ``doc_id`` and ``label`` (0 or 1; other values are
    ignored).  The feature ratios are counted over all labelled texts, the
    linear model is fitted on ``fit_rows`` of them at most, picked by a hash
    of the id.  Without labels of both classes every score is the share of
    good labels, or 0.5.  Null texts are empty; an empty text gets the score
    of the model's bias.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    labelled = saved(labelled.where("label in (0, 1)").selectExpr("doc_id", "cast(label as int) label").distinct(), "quality")
    known = texts.join(sized(labelled), "doc_id")
    counts = known.select("text", "label").mapInArrow(_count_rows, "feature int, bad long, good long")
    rows = counts.groupBy("feature").agg(F.sum("bad"), F.sum("good")).toArrow()
    table = np.ones((2, FEATURES))  # one more of each, so that no ratio is infinite
    for i in (0, 1):
        table[i, rows.column(0).to_numpy()] += rows.column(i + 1).to_numpy()
    picked = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(fit_rows)
    sample = texts.join(F.broadcast(picked), "doc_id").select("text", "label").mapInArrow(_feature_rows, "label int, features binary").toArrow()
    labels = sample.column("label").to_numpy()
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        return texts.select("doc_id", F.lit(share).alias("score"))
    ratios = np.log(table[1] / table[1].sum()) - np.log(table[0] / table[0].sum())
    weights, bias = fit_hinge([np.frombuffer(x.as_buffer(), "<u2") for x in sample.column("features")], ratios, labels)
    return texts.mapInArrow(_score_rows(ratios, weights, bias, boundary), "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; one fifth of the ids is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = (spark.read.parquet(f"{data_dir}/{x}.parquet") for x in ("documents", "labels"))
    scores = score_quality(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
