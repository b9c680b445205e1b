"""Groups of words that are spelling variants of one another.

Two words are near if one edit (a character inserted, deleted or replaced)
turns one into the other.  They are found by asymmetric chunks.  The shorter
word is cut into two disjoint chunks, one at each end, each half its length.
The other word contributes its grams of that length with their positions.  One
edit leaves at least one chunk whole, shifted by one character at most, so a
near pair always meets in a join on chunk and position.  Each pair that meets
is verified.

A kept chunk can only have shifted if the edit lies before it, and then it
keeps its distance from the word's end.  So of all grams those at the two ends
are enough: the first chunk meets a gram at the same start, the last chunk one
at the same end.  Many words share a syllable or two, so the join asks for
more: the edit lies in the rest of the word, and of that rest, too, it leaves
one half whole.

A misspelling is rare and its right form is frequent, so a word's form is its
most frequent near word, if that one is much more frequent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm import vectors
from closingbell.llm.store import saved, sized

#: Letters of words, after A-Z became lower case.
LETTERS = "a-zÀ-ÿ"
_LOWER = bytes(vectors.LOWER)
#: Words that a task counts before it hands its counts on.
COUNTED = 500_000


def lowered(text: str | None) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return (text or "").encode().translate(_LOWER).decode()


def _count_rows(least: int):
    word = re.compile(f"[{LETTERS}]{{{least},}}")

    def counted(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in vectors.batches_of(batches):
            for text in batch.column("text").to_pylist():
                counts.update(word.findall(lowered(text)))
            if len(counts) > COUNTED:
                yield counted(counts)
                counts = Counter()
        yield counted(counts)

    return rows


def word_counts(docs: DataFrame, least: int = 7) -> DataFrame:
    """Return ``word, n`` for the words of the whole texts.

    Words are maximal runs of Latin letters with A-Z in lower case; those of
    fewer than ``least`` characters are left out.  Null and empty texts have
    no words; repeated rows count each; other columns are ignored.
    """
    return docs.select("text").mapInArrow(_count_rows(least), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _chunks(length: Column) -> Column:
    """What one edit can leave of a word of ``length`` characters, read from
    the same places of ``word``: a chunk at one end, half the length, and half
    of the rest."""
    half = F.floor(length / 2).cast("int")
    rest = F.floor((length - half) / 2).cast("int")
    first = lambda n: F.col("word").substr(F.lit(1), n)
    last = lambda n: F.col("word").substr(F.length("word") - n + 1, n)
    kept = (first(half + rest), F.concat(first(half), last(rest)), F.concat(first(rest), last(half)), last(half + rest))
    return F.array(*(F.struct(length.alias("length"), F.lit(i).alias("place"), x.alias("chunk")) for i, x in enumerate(kept)))


def near_words(words: DataFrame) -> DataFrame:
    """Return ``word, n, other, other_n`` for every two near words, once.

    ``words`` has one row for each word, with its count ``n``.  Words of one
    character have no chunks and are near to nothing; neither are nulls.
    """
    size, key = F.length("word"), ["length", "place", "chunk"]
    words = words.select("word", "n").where(size > 1)
    chunks = words.select("word", "n", F.explode(_chunks(size)).alias("part")).select("part.*", "word", "n")
    grams = words.select("word", "n", F.explode(F.concat(_chunks(size), _chunks(size - 1))).alias("part"))
    grams = grams.select("part.*", F.col("word").alias("other"), F.col("n").alias("other_n"))
    met = chunks.join(grams, key).where((F.length("other") > F.col("length")) | (F.col("word") < F.col("other")))
    return met.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word, root`` to the last root.  Every pass doubles the steps
    taken, and counts grow with each step, so a few passes are enough."""
    forms = saved(forms, "spelling")
    while True:
        ahead = sized(forms.select(F.col("word").alias("root"), F.col("root").alias("next")))
        moved = saved(forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        forms = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for every word.

    ``words`` has one row for each word, with its count ``n``.  ``n_near``
    is the number of near words.  ``form`` is the near word with the largest
    count, of several the first in code-point order, if it is at least
    ``ratio`` times as frequent as the word, and ``form_n`` is its count; else
    both are null.  ``root`` is the last word that forms lead to, or the word
    itself.  No words give no rows.
    """
    words = saved(words.select("word", "n"), "spelling")
    pairs = near_words(words).select(F.explode(F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("pair")).select("pair.*")
    best = saved(pairs.groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")), "spelling")
    frequent = -F.col("best.col1") >= ratio * F.col("n")
    judged = words.join(sized(best), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.col1")).alias("form_n"),
    )
    judged = saved(judged, "spelling")
    roots = _roots(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(sized(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
