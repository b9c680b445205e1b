"""Option contracts: cleaned listings, company details, expiry status and
the live contracts of each downloaded options file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import parse_day
from closingbell.functions.ids import option_id
from closingbell.operators.inventory import company_details
from closingbell.operators.numbering import number_rows
from closingbell.schemas import CONTRACT_COLUMNS

EFFECTIVE = "effective"

# Option file columns and their report names.
OPTION_RENAMES = [
    ("IDENTIFIER", "identifier"),
    ("TICKER", "ticker"),
    ("EXPIRATION", "expiration"),
    ("STRIKE", "strike"),
    ("TYPE", "type"),
]
JOINED_COLUMNS = [
    "identifier", "company_name", "ticker", "expiration", "strike", "type",
    "legal_entity_identifier", "central_index_key",
]


def as_of_date(as_of: str | dt.date | None) -> Column:
    """The as-of day as a literal date; today (driver clock) when omitted."""
    if as_of is None:
        as_of = dt.date.today()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def clean_options(listings: DataFrame) -> DataFrame:
    """The five contract columns under lower-case names, nulls kept; ticker
    is the file's own TICKER, not the directory."""
    return listings.select(*[F.col(src).alias(dst) for src, dst in OPTION_RENAMES])


def expiry_status(expiration: str | Column, as_of: str | dt.date | None = None) -> Column:
    """The expiration text when it names a valid day before as_of;
    "effective" when valid and on or after as_of; NULL when unreadable."""
    exp = F.col(expiration) if isinstance(expiration, str) else expiration
    day = parse_day(exp)
    return F.when(day < as_of_date(as_of), exp).when(day >= as_of_date(as_of), F.lit(EFFECTIVE))


def option_expiry_status(listings: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    return listings.select(
        F.col("IDENTIFIER").alias("identifier"),
        F.col("TICKER").alias("ticker"),
        F.col("EXPIRATION").alias("expiration"),
        expiry_status("EXPIRATION", as_of).alias("isExpired"),
    )


def options_with_company(listings: DataFrame, companies: DataFrame, keep_dir: bool = False) -> DataFrame:
    """Each option line paired with every inventory row of equal ticker
    (exact); unmatched lines keep NULL company columns, not "N/A"."""
    details = company_details(companies).withColumnRenamed("ticker", "_company_ticker")
    extra = ["dir_ticker"] if keep_dir else []
    opts = listings.select(*[F.col(src).alias(dst) for src, dst in OPTION_RENAMES], *extra)
    joined = opts.join(details, opts["ticker"] == details["_company_ticker"], "left")
    return joined.select(*JOINED_COLUMNS, *extra)


def numbered_contracts(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Joined contracts numbered from 0 within each directory ticker, in
    ascending order of the eight joined columns (nulls first), before any
    expired contract is dropped; ``_id`` is ticker + "_" + number."""
    joined = options_with_company(listings, companies, keep_dir=True)
    numbered = number_rows(joined, JOINED_COLUMNS, group_cols=["dir_ticker"], name="_n")
    return numbered.withColumn("_id", option_id("ticker", "_n")).drop("_n")


def live_contracts(
    listings: DataFrame, companies: DataFrame, as_of: str | dt.date | None = None, keep_dir: bool = False
) -> DataFrame:
    """Contracts expiring on or after as_of, numbered per directory ticker
    (numbers of dropped contracts leave gaps); isExpired is "effective".
    Lines with an unreadable expiration are dropped (see quarantine)."""
    numbered = numbered_contracts(listings, companies)
    status = expiry_status("expiration", as_of)
    live = numbered.withColumn("isExpired", status).where(F.col("isExpired") == EFFECTIVE)
    extra = ["dir_ticker"] if keep_dir else []
    return live.select(*CONTRACT_COLUMNS, *extra)


def contracts_of_type(contracts: DataFrame, kind: str) -> DataFrame:
    """Contracts whose type is exactly ``kind`` ("call" or "put"), case counting."""
    return contracts.where(F.col("type") == kind)


def contracts_by_expiry(contracts: DataFrame) -> DataFrame:
    """Per (ticker, expiration): calls, puts and other types, rows as given."""
    t = F.col("type")
    return contracts.groupBy("ticker", "expiration").agg(
        F.count(F.when(t == "call", 1)).alias("calls"),
        F.count(F.when(t == "put", 1)).alias("puts"),
        F.count(F.when(t.isNull() | ~t.isin("call", "put"), 1)).alias("other"),
    )


def json_documents(rows: DataFrame, id_col: str = "_id") -> DataFrame:
    """One JSON object per row with a member per non-null column, in column
    order; NULL columns have no member."""
    return rows.select(F.col(id_col), F.to_json(F.struct(*rows.columns)).alias("document"))


def option_orphans(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Option lines whose TICKER is null or matches no company TICKER."""
    known = companies.where(F.col("TICKER").isNotNull()).select("TICKER").distinct()
    return listings.join(known, "TICKER", "left_anti").select("IDENTIFIER", "TICKER", "dir_ticker")


def option_ticker_mismatch(listings: DataFrame) -> DataFrame:
    """Option lines whose TICKER is null or differs from their directory."""
    return listings.where(~F.col("TICKER").eqNullSafe(F.col("dir_ticker"))).select(
        "IDENTIFIER", "TICKER", "dir_ticker", "fetched_at"
    )


def unreadable_expirations(listings: DataFrame) -> DataFrame:
    """Option lines whose expiration names no valid day; they are dropped
    from the live contracts and set aside here to be counted and fixed."""
    return listings.where(parse_day("EXPIRATION").isNull())
