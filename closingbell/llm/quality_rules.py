"""Rules and a likelihood ratio that decide which documents are worth keeping.

Short and repetitive texts fail at once.  The others are compared with a
trusted part of the corpus: words and pairs of neighbouring words are hashed
into a fixed number of classes, whose frequencies in trusted texts and in all
texts are two multinomial models.  A text is kept if the mean logarithm of
their ratio over its words and pairs reaches a threshold, so length does not
matter.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.store import saved, sized

CLASSES = 1 << 15
WINDOW = 8  # words
#: A text whose words and pairs are this much likelier in the whole corpus than in its
#: trusted part is rejected.
THRESHOLD = -0.5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _classes(words: str) -> Column:
    """The classes of all words in an array column, then of all pairs."""
    pairs = F.transform(F.slice(words, 2, F.size(words)), lambda w, i: F.hash(F.get(words, i), w))
    return F.transform(F.concat(F.transform(words, lambda w: F.hash(w)), pairs), lambda h: F.pmod(h, F.lit(CLASSES)))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each class of words and pairs, the logarithm of how much likelier it
    is in trusted documents (``doc_id``) than in all; counts start at 1."""
    marked = docs.select("doc_id", "text").join(sized(saved(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1)), "rules")), "doc_id", "left")
    words = marked.select("trusted", _words(F.col("text")).alias("words"))
    classes = words.select("trusted", F.explode(_classes("words")).alias("class"))
    rows = classes.groupBy("class").agg(F.count("trusted"), F.count("*")).collect()  # CLASSES rows at most
    good, every = [1] * CLASSES, [1] * CLASSES
    for number, n_good, n_every in rows:
        good[number] += n_good
        every[number] += n_every
    if sum(good) == CLASSES:
        return [0.0] * CLASSES
    shift = math.log(sum(every) / sum(good))
    return [round(math.log(g / e) + shift, 4) for g, e in zip(good, every)]


def _repeated_words(hashes: Column, marked: Column) -> tuple[Column, Column]:
    """The windows (hash, start) in order if any repeats, and the number of
    words in those that do."""
    ordered = F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    again = F.filter(marked, lambda x, i: (F.get(marked, i - 1).h == x.h) | F.coalesce(F.get(marked, i + 1).h == x.h, F.lit(False)))
    return ordered, F.sort_array(F.transform(again, lambda x: x.i))


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return one row for each document with its counts and the verdict.

    Columns: ``doc_id``; ``n_words``; ``word_chars``; ``n_symbols`` among
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    one; ``n_repeat_words`` in windows of 8 words that the text holds twice;
    ``base_failed`` with under 20 words or over 30 % repeated ones;
    ``log_ratio`` and ``kept``.  ``trusted`` names the good documents; if
    there are none, every ratio is 0.  Null and empty texts have no words
    and fail.  Repeated rows are judged each; other columns are ignored.
    """
    ratios = ",".join(map(str, log_ratios(docs, trusted)))
    table = F.split(F.lit(ratios), ",").cast("array<double>")
    text, long = F.coalesce("text", F.lit("")), lambda x: x.cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", "text", _words(F.col("text")).alias("words"), lines.alias("lines"))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - WINDOW + 1))
    hashes = F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))), F.expr("cast(array() as array<bigint>)"))
    sums = F.aggregate(_classes("words"), F.lit(0.0), lambda total, c: total + F.get(table, c))
    counted = split.select(
        "doc_id",
        long(F.size("words")).alias("n_words"),
        long(F.length(F.array_join("words", ""))).alias("word_chars"),
        long(F.length(F.regexp_replace(text, "[^#*$%&|<>]+", ""))).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        (sums / F.greatest(2 * F.size("words") - 1, F.lit(1))).alias("log_ratio"),
        hashes.alias("hashes"),
    )
    ordered, again = _repeated_words(F.col("hashes"), F.col("ordered"))
    covered = F.aggregate(
        F.transform("again", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("again", i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b
    )
    counted = counted.withColumn("ordered", ordered).drop("hashes").withColumn("again", again).drop("ordered")
    counted = counted.withColumn("n_repeat_words", F.coalesce(long(covered), F.lit(0).cast("long")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # Stored, as a filter on the verdict would repeat the expressions below it many times over.
    return saved(counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("log_ratio") >= threshold)).alias("kept"), "log_ratio",
    ), "rules")


def labelled_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that reviewers found good and not toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all documents, measured against the labelled good ones."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"), labelled_good(spark, data_dir))
