"""Search for credentials, and how many owners share each of them.

Known formats are always reported.  Other long strings that mix letters and
digits are candidates: whether one is a secret depends on who has it.  Keys
can hold slashes and dots, as paths and host names do; those repeat more of
their characters, which tells them apart.  A
value that stands in the files of many owners is a copied example, a test
constant or a file hash; one that a single owner has looks live.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import vectors
from closingbell.llm.store import saved, sized

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "owned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
CANDIDATE = re.compile("[A-Za-z0-9+_=-]{20,}")
#: Like a candidate, with slashes and dots inside; neither a sentence's full stop nor a name before "=" belongs to it.
JOINED = re.compile("[A-Za-z0-9+/][A-Za-z0-9+/_.-]{18,}[A-Za-z0-9+/_-]={0,2}")
FINDINGS = "doc_id long, owner string, repository string, kind int, start int, stop int, value binary"


def entropy(value: str) -> float:
    """Bits per character."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _candidate(m: re.Match) -> bool:
    return bool(re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])) and entropy(m[0]) >= 3.5


def _joined(m: re.Match) -> bool:
    """Whether a string with slashes or dots is one key.  Random ones reach
    at least 0.8 of the entropy that their length allows; few paths do."""
    value = m[0]
    if not re.search("[/.]", value) or value.startswith("//") and m.string[m.start() - 1 : m.start()] == ":":
        return False
    mixed = all(re.search(x, value) for x in ("[0-9]", "[a-z]", "[A-Z]"))
    return mixed and entropy(value) >= 0.8 * math.log2(min(len(value), 64))


def _overlaps(found: list[tuple[int, int, int, str]]) -> Callable[[int, int], bool]:
    """A test whether a span overlaps one of those found, by binary search."""
    spans = sorted((start, stop) for _, start, stop, _ in found)
    starts, reach = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))

    def test(start: int, stop: int) -> bool:
        before = bisect_left(starts, stop)
        return before > 0 and reach[before - 1] > start

    return test


def find(text: str) -> list[tuple[int, int, int, str]]:
    """Kind, start, end and value of every finding; a candidate that
    overlaps a known format is left out, and so is a part of another one."""
    found = [(0, *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(1, *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [(2, *m.span(), m[0]) for m in HEX.finditer(text)]
    for pattern, fits in ((JOINED, _joined), (CANDIDATE, _candidate)):
        known = _overlaps(found)
        for m in pattern.finditer(text):
            if fits(m) and not known(*m.span()):
                found.append((3, *m.span(), m[0]))
    return found


def _finding_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in vectors.batches_of(batches):
        owners = [batch.column(x).to_pylist() for x in ("doc_id", "owner", "repository")]
        rows = [
            (*own, kind, start, stop, hashlib.sha256(value.encode()).digest()[:16])
            for *own, text in zip(*owners, batch.column("text").to_pylist())
            for kind, start, stop, value in find(text or "")
        ]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], [x.split()[0] for x in FINDINGS.split(", ")])


def find_secrets(docs: DataFrame, owner: str | None = None, repository: str | None = None, max_owners: int = 2, max_repositories: int = 10, key: str = "doc_id") -> DataFrame:
    """Return ``doc_id, kind, start, stop, owners, repositories, live`` for
    every secret in the whole texts.

    ``owner`` and ``repository`` are SQL expressions over the documents, by
    default the column ``source``, or ``doc_id`` in a table without one; a
    null counts as one more owner.  A value is ``live`` if at most
    ``max_owners`` owners and ``max_repositories`` repositories have it.
    Known formats are returned live or not, other candidates only if live.
    Positions are code points, the end exclusive.  Rows with one ``doc_id``
    count as one document; null and empty texts have no secrets.  ``key`` is
    an expression whose value is returned as ``doc_id`` instead.
    """
    usual = "source" if "source" in docs.columns else "doc_id"
    owner, repository = owner or usual, repository or usual
    named = docs.select(F.expr(key).alias("doc_id"), F.expr(f"cast({owner} as string)").alias("owner"), F.expr(f"cast({repository} as string)").alias("repository"), "text")
    found = saved(named.mapInArrow(_finding_rows, FINDINGS), "secrets")
    pairs = found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    distinct = lambda name: pairs.groupBy("value", name).agg(F.lit(1).alias("one")).groupBy("value").agg(F.count("*").alias(f"n_{name}"))
    shares = saved(distinct("owner").join(distinct("repository"), "value"), "secrets")
    live = (F.col("n_owner") <= max_owners) & (F.col("n_repository") <= max_repositories)
    judged = found.join(sized(shares), "value").withColumn("live", live).where("live or kind < 3")
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    return judged.select("doc_id", kind.alias("kind"), "start", "stop", F.col("n_owner").alias("owners"), F.col("n_repository").alias("repositories"), "live")


def spans_by_document(found: DataFrame) -> DataFrame:
    """One row for each document with secrets: ``doc_id`` and ``found``, an
    array of its secrets by start, then kind."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    rows = F.struct("start", rank.alias("rank"), "kind", "stop", "live")
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set(rows)).alias("found"))


def redact(docs: DataFrame, mark: str = "[secret]", **options) -> DataFrame:
    """The documents with every secret replaced by ``mark``; all columns and
    all rows stay, and ``n_chars`` is brought up to date if it is there.

    Secrets belong to texts, told apart by a 64-bit hash, so rows without an
    id and rows that share one are each redacted by what they hold."""
    free = "_" * max(map(len, docs.columns))  # makes a name longer than any column of the documents
    digest, spans = f"{free}digest", f"{free}found"
    found = spans_by_document(find_secrets(docs, key="xxhash64(text)", **options)).toDF(digest, spans)
    found = sized(saved(found, "secrets"), spans)
    # Spans come by start; one that begins within those before it only moves their end.
    cut = F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda done, x: F.struct(
            F.when(x.start < done.end, done.text).otherwise(F.concat(done.text, F.col("text").substr(done.end + 1, x.start - done.end), F.lit(mark))).alias("text"),
            F.greatest(done.end, x.stop).alias("end"),
        ),
        lambda done: F.concat(done.text, F.col("text").substr(done.end + 1, F.length("text"))),
    )
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(cut)
    out = docs.join(found, F.xxhash64("text") == F.col(digest), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(kind))
    return out.select(docs.columns)


def secret_spans_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id").join(sized(saved(spans_by_document(find_secrets(docs)), "secrets"), "found"), "doc_id", "left")
    joined = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    spans, known = F.coalesce("found", F.expr("cast(array() as array<struct<start:int,rank:bigint,kind:string,stop:int,live:boolean>>)")), lambda s: s.kind != "owned"
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("found", spans).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("found", known)), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s.live)).cast("long").alias("n_live"),
    )
