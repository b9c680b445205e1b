"""Ranked search for the documents that fit a text best, by range maxima.

The index consists of segments, each with the posting lists of some thousand
documents: for every term, where it occurs and how often.  To search a segment,
the score that each posting adds is worked out, and a sparse table over each
list tells the largest one in any interval of documents at once.  The sum of
these maxima over a query's terms bounds the score of every document in the
interval.

The search is best-first.  It starts with the interval of all documents.  The
interval with the highest bound is split at the document that has its largest
single score; that document is scored, the parts on both sides get bounds of
their own.  Once no bound reaches the lowest score that still counts, the rest
is left alone.  Intervals of all queries are split in batches, so that the
work is a few array operations.  A task keeps its best documents from segment
to segment, which lets it leave ever more alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm import vectors
from closingbell.llm.store import LARGE_ROWS, saved

#: Bytes of text in a segment, at least; a task's last one may have fewer.
SEGMENT = 8 << 20
#: Bytes of queries that are searched for at once.
QUERIES = 1 << 20
#: Intervals of one query that are split at once.
BATCH = 32
#: Terms are runs of ASCII letters, digits and all other characters beyond ASCII.
_TERM = np.full(256, 32, np.uint8)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _TERM[_low:_high] = vectors.LOWER[_low:_high]
_PLACE = 24  # bits

SEGMENTS = "doc_ids array<long>, lengths array<int>, terms array<long>, starts array<int>, places array<int>, counts array<int>"


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and where each text's terms start."""
    buf, bounds = vectors.utf8(column)
    buf = _TERM[buf]
    starts, ends, first = vectors.word_spans(buf, bounds)
    return vectors.word_hashes(buf, starts, ends).view(np.int64), first


def _postings(terms: np.ndarray, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort by term, then document, and add up what belongs together."""
    order = np.argsort(terms, kind="stable")
    terms, places, counts = terms[order], places[order], counts[order]
    first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (places[1:] != places[:-1])][: len(terms)])
    return terms[first], places[first], np.add.reduceat(counts, first) if len(first) else counts


def _list_of(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _segment(ids: list[pa.Array], lengths: list[np.ndarray], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    terms, places, counts = _postings(*(np.concatenate(x) for x in zip(*parts)))
    first = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][: len(terms)])
    names = [x.split()[0] for x in SEGMENTS.split(", ")]
    values = [np.concatenate([x.to_numpy(zero_copy_only=False) for x in ids]), np.concatenate(lengths), terms[first], np.r_[first, len(terms)], places, counts]
    return pa.record_batch([_list_of(x, pa.int64() if i in (0, 2) else pa.int32()) for i, x in enumerate(values)], names)


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, lengths, parts, size, n = [], [], [], 0, 0
    for batch in vectors.batches_of(batches):
        hashes, first = terms_of(batch.column("text"))
        places = np.repeat(np.arange(batch.num_rows) + n, np.diff(first))
        parts.append(_postings(hashes, places, np.ones(len(hashes), np.int64)))
        ids.append(batch.column("doc_id"))
        lengths.append(np.diff(first))
        n, size = n + batch.num_rows, size + batch.column("text").nbytes
        if size >= SEGMENT or n >= (1 << _PLACE) - (1 << 20):
            yield _segment(ids, lengths, parts)
            ids, lengths, parts, size, n = [], [], [], 0, 0
    if n:
        yield _segment(ids, lengths, parts)


def build_index(docs: DataFrame) -> DataFrame:
    """The segments of an index over the whole texts; store it to search it,
    with ``LARGE_ROWS``, so that a task reads few segments at once.

    A term is a run of characters other than ASCII punctuation, spaces and
    controls, with A-Z in lower case.  Null and empty texts have none.  Each
    row is a document of its own, repeated ones too; rows with a null
    ``doc_id`` are left out, other columns are ignored.
    """
    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(_segment_rows, SEGMENTS)


class _Segment:
    """Posting lists of the given terms, ready for interval queries."""

    def __init__(self, row: dict[str, np.ndarray], terms: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int):
        at = np.minimum(np.searchsorted(row["terms"], terms), max(len(row["terms"]) - 1, 0))
        there = row["terms"][at] == terms if len(row["terms"]) else np.zeros(len(terms), bool)
        low = np.where(there, row["starts"][at], 0).astype(np.int64)
        size = np.where(there, row["starts"][np.minimum(at + 1, len(row["starts"]) - 1)] - low, 0)
        lists = np.repeat(np.arange(len(terms)), size)
        source = np.arange(len(lists)) + np.repeat(low - np.cumsum(size) + size, size)
        self.n, self.ids = len(row["doc_ids"]), row["doc_ids"]
        self.places, count = row["places"][source].astype(np.int64), row["counts"][source].astype(np.int64)
        length = 50 + 50 * row["lengths"].astype(np.int64) * n_docs // max(n_terms, 1)
        self.scores = weights[lists] * (1_000_000_000 * count // (1000 * count + 20 * length[self.places]))
        self.keys = lists * (self.n + 1) + self.places
        # Row k of the table: where the largest score of 2**k successive postings is.
        self.table = [np.arange(len(lists), dtype=np.int32)]
        while 2 << (len(self.table) - 1) <= max(size, default=0):
            half, best = 1 << (len(self.table) - 1), self.table[-1].copy()
            one, two = best[:-half], best[half:]
            best[:-half] = np.where(self.scores[one] >= self.scores[two], one, two)
            self.table.append(best)
        self.table = np.stack(self.table)

    def bounds(self, lists: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval the sum of its lists' maxima, and the document
        with the largest one.  ``owner`` tells whose interval a list is for."""
        a = np.searchsorted(self.keys, lists * (self.n + 1) + low[owner])
        b = np.searchsorted(self.keys, lists * (self.n + 1) + high[owner])
        full = np.flatnonzero(a < b)
        a, b, owner = a[full], b[full], owner[full]
        level = np.frexp(b - a)[1] - 1
        one, two = self.table[level, a], self.table[level, b - (1 << level)]
        best = np.where(self.scores[one] >= self.scores[two], one, two)
        total, peak = np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
        if len(best):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            total[owner[first]] = np.add.reduceat(self.scores[best], first)
            peak[owner[first]] = np.maximum.reduceat((self.scores[best] << _PLACE) | self.places[best], first) & ((1 << _PLACE) - 1)
        return total, peak


class Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.query, self.score, self.doc = k, *(np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(queries, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = np.r_[self.query, query], np.r_[self.score, score], np.r_[self.doc, doc]
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        self.query, self.score, self.doc = (x[rank < self.k] for x in (query, score, doc))


def search_segment(segment: _Segment, lists: np.ndarray, first: np.ndarray, best: Best) -> int:
    """Add the segment's documents to ``best``; ``lists[first[q]:first[q+1]]``
    are the lists of query q.  Returns the number of documents scored."""
    size, scored = np.diff(first), 0

    def bounded(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        owner = np.repeat(np.arange(len(query)), size[query])
        mine = np.arange(len(owner)) + np.repeat(first[query] - np.cumsum(size[query]) + size[query], size[query])
        return query, low, high, *segment.bounds(lists[mine], owner, low, high)

    every = np.arange(len(size))
    open_ = bounded(every, np.zeros_like(every), np.full_like(every, segment.n))
    while True:
        query, low, high, bound, peak = (x[open_[3] >= best.least[open_[0]]] for x in open_)
        if not len(query):
            return scored
        order = np.lexsort((-bound, query))
        query, low, high, bound, peak = (x[order] for x in (query, low, high, bound, peak))
        now = np.arange(len(query)) - np.searchsorted(query, query) < BATCH
        q, at = query[now], peak[now]
        _, _, _, score, _ = bounded(q, at, at + 1)
        scored += len(q)
        best.add(q, score, segment.ids[at])
        parts = np.r_[q, q], np.r_[low[now], at + 1], np.r_[at, high[now]]
        some = (parts[1] < parts[2]) & (np.r_[bound[now], bound[now]] >= best.least[parts[0]])
        parts = bounded(*(x[some] for x in parts))
        open_ = tuple(np.r_[x[~now], y] for x, y in zip((query, low, high, bound, peak), parts))


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in batch.schema.names}


def _frequency_rows(terms: np.ndarray):
    """In how many documents each of the sorted terms occurs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for row in _rows_of(batches):
            here, mine, theirs = np.intersect1d(terms, row["terms"], assume_unique=True, return_indices=True)
            total[mine] += row["starts"][theirs + 1] - row["starts"][theirs]
        some = np.flatnonzero(total)
        yield pa.record_batch({"term": some, "df": total[some]})

    return rows


def _hit_rows(items: np.ndarray, lists: np.ndarray, first: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        for row in _rows_of(batches):
            search_segment(_Segment(row, terms, weights, n_docs, n_terms), lists, first, best)
        yield pa.record_batch({"item_id": items[best.query], "doc_id": best.doc, "score": best.score})

    return rows


def search(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Return ``item_id, rank, doc_id, score``: the ``k`` documents that fit
    each item's text best, with scores above 0, equal ones by ``doc_id``.

    ``index`` is a stored table of ``build_index``.  A term that is rare in
    the corpus counts more, and so does one that fills more of a document.
    Rows with one ``item_id`` count as one item with all their terms; items
    without terms find nothing, and those with a null id are left out.
    """
    items = items.where("item_id is not null and text is not null").select("item_id", "text")
    sizes = index.select(F.expr("size(filter(lengths, n -> n > 0))").alias("docs"), F.expr("aggregate(lengths, 0L, (a, n) -> a + n)").alias("terms"))
    n_docs, n_terms = (x or 0 for x in sizes.agg(F.sum("docs"), F.sum("terms")).first())
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERIES)
    found = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not some.num_rows:
            continue
        hashes, first = terms_of(some.column("text").chunk(0))
        ids, owner = np.unique(some.column("item_id").to_numpy(), return_inverse=True)
        pairs = np.unique(np.stack([np.repeat(owner, np.diff(first)), hashes]), axis=1)
        terms, lists = np.unique(pairs[1], return_inverse=True)
        df = np.zeros(len(terms), np.int64)
        for row in index.select("terms", "starts").mapInArrow(_frequency_rows(terms), "term long, df long").groupBy("term").agg(F.sum("df")).collect():
            df[row[0]] = row[1]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
        first = np.searchsorted(pairs[0], np.arange(len(ids) + 1))
        hits = saved(index.mapInArrow(_hit_rows(ids, lists, first, terms, weights, n_docs, n_terms, k), "item_id long, doc_id long, score long"), "search")
        found = hits if found is None else found.union(hits)
    if found is None:
        return items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    docs, items = (spark.read.parquet(f"{data_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return search(saved(build_index(docs), "search", **LARGE_ROWS), items)
