"""Packing of tokenized documents into training sequences of one length.

Documents are dealt to random groups, and each group is packed on its own by
first-fit decreasing.  Whole multiples of the sequence length are cut off
first; the remainders are placed largest first, each into the first sequence
with room for it, which a tournament tree over the free room finds in
logarithmic time.  What room is left is filled with pieces of the emptiest
sequences, and the last sequence is divided into lengths that are powers of
two, so no padding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import encoding, vectors

#: Documents in a group, on average.
GROUP_DOCS = 1000


def first_fit_decreasing(sizes: list[int], room: int) -> list[list[int]]:
    """Indexes of the sizes in each bin of ``room``; every size must fit."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free = [room] * (2 * leaves)  # free[i] is the larger of free[2i] and free[2i + 1]
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at, size = 1, sizes[item]
        while at < leaves:
            at *= 2
            at += free[at] < size
        if at - leaves == len(bins):
            bins.append([])
        bins[at - leaves].append(item)
        free[at] -= size
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
    return bins


def pack_group(lengths: list[int], room: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document index, start, length) that hold every token
    once.  All have ``room`` tokens but the last, whose sizes are powers of
    two; ``room`` must be one as well."""
    full = [[(i, start, room)] for i, n in enumerate(lengths) for start in range(0, n - room + 1, room)]
    rest = [(i, n - n % room, n % room) for i, n in enumerate(lengths) if n % room]
    bins = [[rest[i] for i in x] for x in first_fit_decreasing([x[2] for x in rest], room)]
    fill = lambda b: sum(x[2] for x in b)
    bins.sort(key=fill, reverse=True)
    at = 0
    while at < len(bins) - 1:
        gap = room - fill(bins[at])
        while gap and at < len(bins) - 1:
            i, start, n = bins[-1].pop()
            bins[at].append((i, start, min(n, gap)))
            if n > gap:
                bins[-1].append((i, start + gap, n - gap))
            gap -= min(n, gap)
            if not bins[-1]:
                bins.pop()
        at += not gap
    last, sizes = (bins.pop() if bins else []), []
    while left := fill(last):
        gap, piece = 1 << (left.bit_length() - 1), []
        while gap:
            i, start, n = last.pop()
            piece.append((i, start, min(n, gap)))
            if n > gap:
                last.append((i, start + gap, n - gap))
            gap -= min(n, gap)
        sizes.append(piece)
    return full + bins + sizes


def _encoded(definition: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding.encoder(definition)
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in vectors.batches_of(batches):
            ids = [encoder.ids(x or "").tobytes() + end for x in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("bin_group"), pa.array(ids, pa.binary())], ["doc_id", "bin_group", "ids"])

    return rows


def _packed(room: int, width: int):
    def sequences(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        ids = [np.frombuffer(x.as_buffer(), f"<u{width}") for x in group.column("ids")]
        names, number = group.column("doc_id").to_pylist(), group.column("bin_group")[0].as_py()
        rows = []
        for k, sequence in enumerate(pack_group([len(x) for x in ids], room)):
            offset = 0
            for i, start, n in sequence:
                rows.append((names[i], start, n, ids[i][start : start + n].astype("<u4").tobytes(), len(ids[i]), (number << 32) + k, offset))
                offset += n
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        fields = [x.split()[0] for x in PIECES.split(", ")]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], fields)

    return sequences


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, room: int = 1024, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Encode every whole text, append ``end_id``, and pack the ids into
    sequences of at most ``room`` tokens, a power of two.

    Returns one row for each piece of a document: ``doc_id``, ``start`` in
    the document's ids, ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id``, and the ``offset`` in that
    sequence.  Every sequence has ``room`` tokens or a power of two.  Null
    and empty texts are the end id alone.  Each row is packed, repeated ones
    too; other columns are ignored; no rows give no sequences.
    """
    definition = encoding.definition(tokenizer)
    groups = -(-docs.count() // GROUP_DOCS) or 1
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(groups)).alias("bin_group"))
    encoded = dealt.mapInArrow(_encoded(definition, end_id), "doc_id long, bin_group long, ids binary")
    return encoded.groupBy("bin_group").applyInArrow(_packed(room, encoding.TextEncoder(definition).kind.itemsize), PIECES)


def packing_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which part of which document stands where in which sequence."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
