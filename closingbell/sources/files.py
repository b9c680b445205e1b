"""Raw downloaded CSV files, one row per file with its whole text.

A vendor file may start with a line such as ``COUNT: 55,PAGE: 1`` above its
header, may use ``\\r\\n`` line ends, and may order or extend its columns
differently from other files.  Every file is therefore parsed on its own:
the header is found per file, and values bind to columns by header name.
All of it is column expressions on the file row (split, array search,
regular expressions), so files are parsed in parallel where they are stored and no
file crosses the network before its lines are exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.text import ticker_of_path

PRICE_HEADER = ["DATE", "CLOSE"]
OPTION_HEADER = ["IDENTIFIER"]
#: A field by which each kind's header is told from the lines above it.
HEADER_FIELDS = {"price": "DATE", "options": "IDENTIFIER", "news": "TITLE", "companies": "TICKER", "list": "name"}
PRICE_FIELDS = ["DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"]
OPTION_FIELDS = ["IDENTIFIER", "TICKER", "EXPIRATION", "STRIKE", "TYPE"]


def file_lines(body: str | Column = "body") -> Column:
    """The file's lines: split at \\n, a trailing \\r dropped from each."""
    b = F.col(body) if isinstance(body, str) else body

    def without_return(line: Column) -> Column:  # most lines have none, which is quicker to see than to replace
        return F.when(line.contains("\r"), F.regexp_replace(line, "\r$", "")).otherwise(line)

    return F.transform(F.split(b, "\n", -1), without_return)


def file_records(body: str = "body") -> Column:
    """The file's records: like lines, but a line break inside quotes does
    not end one.  Only quotes are counted: doubled ones leave the count even.
    """
    # Between quotes, every second piece lies outside.  A quote is written as "q and the end of a record as "n,
    # which no piece holds, so that the pieces can be joined and cut anew.
    pieces = F.split(body, '"', -1)
    coded = F.transform(pieces, lambda x, i: F.when(i % 2 == 0, F.regexp_replace(x, "\r?\n", '"n')).otherwise(x))
    return F.transform(F.split(F.array_join(coded, '"q'), '"n', -1), lambda x: F.replace(x, F.lit('"q'), F.lit('"')))


def newest_versions(files: DataFrame, *scope: str) -> DataFrame:
    """The newest file of each path (within ``scope``) that is not empty; of
    several fetched at once the one with the greatest ``file_id``."""
    full = files.where("body <> ''")
    newest = full.groupBy(*scope, "path").agg(F.max(F.struct("fetched_at", "file_id")).file_id.alias("file_id"))
    return full.join(newest.select("file_id"), "file_id", "left_semi")


def header_position(lines: Column, required: Sequence[str]) -> Column:
    """1-based index of the first line whose comma-separated fields include
    every name in ``required``; 0 when there is none."""

    def is_header(line: Column) -> Column:
        fields = F.split(line, ",", -1)
        cond = F.lit(True)
        for name in required:  # only lines that hold the name at all are split
            cond = cond & line.contains(name)
        for name in required:
            cond = cond & F.array_contains(fields, name)
        return cond

    return F.array_position(F.transform(lines, is_header), True).cast("int")


def lines_after(lines: Column, pos: Column) -> Column:
    """Non-empty lines after position ``pos`` (1-based)."""
    rest = F.slice(lines, pos + 1, F.greatest(F.size(lines) - pos, F.lit(0)))
    return F.filter(rest, lambda line: line != "")


def _kind_header(kind: Column, lines: Column) -> Column:
    at = F.lit(0)
    for name, field in HEADER_FIELDS.items():
        at = F.when(kind == name, header_position(lines, [field])).otherwise(at)
    return at


def scan_preamble(files: DataFrame) -> DataFrame:
    """Per non-empty file: the lines above its header joined by \\n (NULL
    when none) and the header's fields in file order (NULL without a header).
    The header is the first line holding DATE (price) or IDENTIFIER (options)."""
    with_lines = files.where(F.col("body") != "").select(
        "file_id", "path", file_lines().alias("_lines"), "kind"
    )
    with_pos = with_lines.withColumn("_pos", _kind_header(F.col("kind"), F.col("_lines")))
    pos = F.col("_pos")
    return with_pos.select(
        "file_id",
        "path",
        F.when(pos > 1, F.array_join(F.slice("_lines", 1, pos - 1), "\n")).alias("preamble"),
        F.when(pos > 0, F.split(F.element_at("_lines", pos), ",", -1)).alias("header_columns"),
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Status of each file: "empty" (zero bytes), "no_header", "header_only"
    or "data", with the number of non-empty lines after the header.  Only
    files with data may replace stored rows; empty files never clear them."""
    lines = F.when(F.col("kind") == "news", file_records()).otherwise(file_lines())
    with_lines = files.select("file_id", "path", "kind", "body", lines.alias("_lines"))
    with_pos = with_lines.withColumn("_pos", _kind_header(F.col("kind"), F.col("_lines")))
    pos = F.col("_pos")
    data_lines = F.when(pos > 0, F.size(lines_after(F.col("_lines"), pos))).otherwise(0)
    staged = with_pos.select("file_id", "path", "kind", "body", "_pos", data_lines.alias("_n"))
    status = (
        F.when(F.col("body") == "", F.lit("empty"))
        .when(F.col("_pos") == 0, F.lit("no_header"))
        .when(F.col("_n") == 0, F.lit("header_only"))
        .otherwise(F.lit("data"))
    )
    return staged.select(
        "file_id",
        "path",
        "kind",
        ticker_of_path("path").alias("ticker"),
        status.alias("status"),
        F.when(status == "data", F.col("_n")).otherwise(0).cast("bigint").alias("data_lines"),
    )


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, however many: quotes are removed, doubled
    quotes undone, and empty fields are NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(',("[^"]*(?:""[^"]*)*"|[^,]*)'), 1)

    def value(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) > 1)
        plain = F.when(quoted, F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x)
        return F.when(plain != "", plain)

    return F.transform(raw, value)


def parse_files(files: DataFrame, kind: str, required: Sequence[str], fields: Sequence[str], lines: Column | None = None) -> DataFrame:
    """Data lines of files of ``kind`` as rows of ``fields``, bound by header
    name; adds ``dir_ticker`` (path up to the first "/"), ``fetched_at`` and
    ``file_id``.  Quoted values are unquoted and doubled quotes undone; an
    empty field is NULL; other text is kept exactly, spaces included.
    ``lines`` gives a file's records if they are not simply its lines."""
    with_lines = files.where(F.col("kind") == kind).select(
        "file_id", "fetched_at", ticker_of_path("path").alias("dir_ticker"), (file_lines() if lines is None else lines).alias("_lines")
    )
    lines = F.col("_lines")
    with_pos = with_lines.withColumn("_pos", header_position(lines, required))
    pos = F.col("_pos")
    staged = with_pos.select(
        "file_id",
        "fetched_at",
        "dir_ticker",
        F.when(pos > 0, F.split(F.element_at(lines, pos), ",", -1)).alias("_header"),
        F.when(pos > 0, lines_after(lines, pos)).alias("_data"),
    )
    # Files without data give one null line, dropped afterwards: Spark would run a
    # filter on the header or the data before these columns, and so split each file again.
    exploded = staged.select("file_id", "fetched_at", "dir_ticker", "_header", F.explode_outer("_data").alias("_line"))
    exploded = exploded.where(F.col("_line").isNotNull())
    with_values = exploded.withColumn("_values", csv_fields(F.col("_line")))

    def field(name: str) -> Column:
        at = F.array_position(F.col("_header"), name)
        return F.when(at > 0, F.get("_values", at.cast("int") - 1))

    return with_values.select(*[field(n).alias(n) for n in fields], "dir_ticker", "fetched_at", "file_id")


def parse_price_files(files: DataFrame) -> DataFrame:
    """Bar lines of the price files: ticker, DATE..VOLUME, fetched_at.
    Zero-byte and header-only files give no rows; extra columns such as
    ADJ_CLOSE are ignored; columns bind by header name in any order."""
    parsed = parse_files(files, "price", PRICE_HEADER, PRICE_FIELDS)
    return parsed.select(F.col("dir_ticker").alias("ticker"), *PRICE_FIELDS, "fetched_at", "file_id")


def parse_option_files(files: DataFrame) -> DataFrame:
    """Option listing lines of the options files, tagged with the directory
    ticker: IDENTIFIER..TYPE, dir_ticker, fetched_at."""
    parsed = parse_files(files, "options", OPTION_HEADER, OPTION_FIELDS)
    return parsed.select(*OPTION_FIELDS, "dir_ticker", "fetched_at", "file_id")


def parse_news_files(files: DataFrame) -> DataFrame:
    """Items of the news files: ticker, TITLE, PUBLICATION_DATE, URL, SUMMARY.
    A quoted value can hold line breaks, so an item can span several lines."""
    fields = ["TITLE", "PUBLICATION_DATE", "URL", "SUMMARY"]
    parsed = parse_files(files, "news", ["TITLE"], fields, file_records())
    return parsed.select(F.col("dir_ticker").alias("ticker"), *fields)


def refreshed_option_dirs(files: DataFrame) -> DataFrame:
    """Directory tickers whose options file has a header, header-only files
    included: their stored contracts are replaced, even by nothing."""
    return (
        files.where((F.col("kind") == "options") & (header_position(file_lines(), OPTION_HEADER) > 0))
        .select(ticker_of_path("path").alias("dir_ticker"))
        .distinct()
    )
