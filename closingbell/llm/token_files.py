"""Token ids of a corpus in a compact binary table with random access.

Each row of the table is a block of whole documents in ascending ``doc_id``
order: their ids, packed into as few bits as the vocabulary needs.  64 ids
fill a whole number of 64-bit words, so numpy packs and unpacks a block in
64 steps whatever its length, and any range of ids is read from the blocks
that hold it.  A block knows how many ids stand before it in its part of the
table; the parts' totals, one row for each, give its place in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm import encoding, vectors
from closingbell.llm.store import sized
from closingbell.session import run_dir

BLOCK_IDS = 1 << 16
BLOCKS = "part int, before long, n_ids long, bits int, doc_ids array<long>, lengths array<int>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits, the first id lowest."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(rows), bits), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= rows[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= rows[:, i] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a packed block."""
    low = start // 64
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)[low : -(-stop // 64)]
    rows = np.empty((len(words), 64), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        rows[:, i] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            rows[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    ids = rows.reshape(-1)[start - 64 * low : stop - 64 * low]
    return (ids & np.uint64((1 << bits) - 1)).astype("<u4")


def _block_rows(definition: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding.encoder(definition)
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        end = np.array([end_id], encoder.kind)
        part, before, held, names, lengths = TaskContext.get().partitionId(), 0, [], [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            columns = [part, before, len(ids), bits, names, lengths, pack(ids, bits)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            fields = [x.split()[0] for x in BLOCKS.split(", ")]
            return pa.record_batch([pa.array([x], kind) for x, kind in zip(columns, kinds)], fields)

        for batch in vectors.batches_of(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                held.append(np.concatenate([encoder.ids(text or ""), end]))
                names.append(doc_id)
                lengths.append(len(held[-1]))
                if sum(lengths[-1:]) >= BLOCK_IDS or sum(lengths) >= BLOCK_IDS:
                    yield block()
                    before, held, names, lengths = before + sum(lengths), [], [], []
        if held:
            yield block()

    return rows


def write_tokens(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write the ids of all
    documents in ascending ``doc_id`` order to a new table at ``path``.

    Null and empty texts give the end id alone; null ids come first, and
    rows with one id follow each other.  Other columns are ignored.
    Returns the table as ``read_blocks`` does.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(_block_rows(encoding.definition(tokenizer), end_id), BLOCKS)
    blocks.write.option("compression", "zstd").parquet(path)
    return read_blocks(docs.sparkSession, path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``: the number of ids in the corpus before each."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    return blocks.join(sized(parts), "part").withColumn("start", F.col("offset") + F.col("before")).drop("offset", "before")


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ends = np.cumsum(block["lengths"])
            ids = unpack(block["packed"], block["bits"], 0, block["n_ids"])
            yield pa.record_batch({
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + ends - block["lengths"],
                "n_tokens": pa.array(block["lengths"], pa.int64()),
                "ids": pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
            })


def read_documents(blocks: DataFrame) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids``, the ids as little-endian
    unsigned 32-bit integers."""
    return blocks.mapInArrow(_document_rows, "doc_id long, start long, n_tokens long, ids binary")


def read_range(blocks: DataFrame, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the corpus, from the blocks that hold
    them.  The range must fit in the caller's memory."""
    rows = blocks.where((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)).orderBy("start").collect()
    parts = [unpack(bytes(r.packed), r.bits, max(start - r.start, 0), min(stop - r.start, r.n_ids)) for r in rows]
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids stand in the token table, and their checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    blocks = write_tokens(docs, run_dir(spark, "tokens"))
    return read_documents(blocks).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
