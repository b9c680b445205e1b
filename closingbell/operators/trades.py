"""Client trades, holdings and the trade rating.

Scale notes.  Trades are the largest table and one house account places
about a tenth of them, so no step groups trades by client into one task:
  * Holdings multiply a trade once per holding row of its client.  Where
    only that multiplicity matters (the rating), holdings are first reduced
    to one count per client (a partial aggregation) and each rated trade is
    repeated in place, instead of joining wide holdings rows to every trade.
  * Trades meet bars on (ticker, trade date), a key spread over days; AQE's
    skew handling splits any hot key that remains.
  * Counts per client or ticker are partial aggregations, written to the
    shared folder before they meet the trades, so that a hot key can be split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import parse_day
from closingbell.functions.rating import rated_amount, rating
from closingbell.functions.text import parse_number
from closingbell.schemas import HOLDING_COLUMNS, RATING_COLUMNS, TRADE_TEXT_COLUMNS
from closingbell.session import per_key_table

TRADE_COLUMNS = [*TRADE_TEXT_COLUMNS, "received_at"]
HOLDING_OUTPUT = ["asofdate", "holding_ticker", "company_name", "volume", "client", "value_usd", "acc_type"]
#: Trades of one client that are paired with its holdings in one task.
SLICE_ROWS = 100_000


def trades_with_clients(trades: DataFrame, holdings: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Each trade paired with every holdings row of its client (exact match);
    a trade without one appears once with NULL holding columns.  The
    holding's ticker is named holding_ticker.

    The trades of a client with more than ``slice_rows`` of them are dealt
    into slices, and its holdings are repeated once per slice, so that no
    task pairs all trades of a busy client."""
    slices = F.ceil(F.col("_trades") / slice_rows).cast("int")
    busy = per_key_table(
        trades.where(F.col("client_id").isNotNull())
        .groupBy(F.col("client_id").alias("_busy"))
        .agg(F.count(F.lit(1)).alias("_trades"))
        .where(F.col("_trades") > slice_rows)
        .select("_busy", slices.alias("_slices"))
    )
    count = F.coalesce(F.col("_slices"), F.lit(1))
    h = holdings.select(*[F.col(c).alias("holding_ticker" if c == "ticker" else c) for c in HOLDING_COLUMNS])
    h = h.join(F.broadcast(busy), h["client"] == busy["_busy"], "left")
    h = per_key_table(h.select(*HOLDING_OUTPUT, F.explode(F.sequence(F.lit(0), count - 1)).alias("_holding_slice")))
    t = trades.join(F.broadcast(busy), trades["client_id"] == busy["_busy"], "left")
    t = t.select(*TRADE_COLUMNS, F.pmod(F.hash("_id", "received_at"), count).alias("_slice"))
    same = (t["client_id"] == h["client"]) & (t["_slice"] == h["_holding_slice"])
    return t.join(h, same, "left").select(*TRADE_COLUMNS, *HOLDING_OUTPUT)


def trades_for_ticker(trades: DataFrame, holdings: DataFrame, ticker: str) -> DataFrame:
    """Trades whose own ticker is exactly ``ticker``, paired with holdings."""
    return trades_with_clients(trades.where(F.col("ticker") == ticker), holdings)


def fulfilled_buys(trades: DataFrame) -> DataFrame:
    """Trades with trans_type exactly "buy" and fullfilled exactly "true"."""
    return trades.where((F.col("trans_type") == "buy") & (F.col("fullfilled") == "true"))


def _bars_on_day(bars: DataFrame, cols: list[str]) -> DataFrame:
    return bars.select(F.col("ticker").alias("_bar_ticker"), *cols)


def trades_with_prices(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Each trade paired with every raw price line of its ticker whose DATE
    text equals its trans_date; a trade with none appears once with NULL bar
    columns.  Bars are raw: no fill, repeats and corrections each pair."""
    cols = ["DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"]
    b = _bars_on_day(bars, cols)
    cond = (trades["ticker"] == b["_bar_ticker"]) & (trades["trans_date"] == b["DATE"])
    return trades.join(b, cond, "left").select(*TRADE_COLUMNS, *cols)


def rate_trades(trades: DataFrame, bars: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rate each trade against every price line of its ticker and day.

    Returns analysis, CLOSE, OPEN, _id, ask_price, book_value, client_id (and
    any ``keep`` columns); analysis is NULL when there is no line that day,
    the amount or close is not a number, or the flag is not "true"/"false".
    """
    keep = keep or []
    b = _bars_on_day(bars, ["DATE", "OPEN", "CLOSE"])
    cond = (trades["ticker"] == b["_bar_ticker"]) & (trades["trans_date"] == b["DATE"])
    joined = trades.join(b, cond, "left")
    return joined.select(
        rating("fullfilled", "book_value", "ask_price", "CLOSE").alias("analysis"),
        "CLOSE",
        "OPEN",
        "_id",
        "ask_price",
        "book_value",
        "client_id",
        *[trades[c] for c in keep],
    )


def holdings_per_client(holdings: DataFrame) -> DataFrame:
    """Holdings rows per client (repeats counted); NULL clients match nothing."""
    return (
        holdings.where(F.col("client").isNotNull())
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("holding_rows"))
    )


def rate_trades_with_holdings(trades: DataFrame, holdings: DataFrame, bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The rating as the per-ticker job produces it: each trade repeated once
    per holdings row of its client (once when it has none), then rated
    against every price line of its ticker and day.  No holding column is
    output, so only the count per client is joined.  ``keep`` names further
    trade columns to return."""
    rated = rate_trades(trades, bars, list(keep))
    counts = per_key_table(holdings_per_client(holdings))
    joined = rated.join(counts, rated["client_id"] == counts["client"], "left")
    copies = F.coalesce(F.col("holding_rows"), F.lit(1))
    return joined.select(*RATING_COLUMNS, *keep, F.explode(F.sequence(F.lit(1), copies)).alias("_copy")).drop("_copy")


def rating_counts(rated: DataFrame, by: str) -> DataFrame:
    """Rated rows per (``by``, analysis); NULLs form their own groups."""
    return rated.groupBy(by, "analysis").agg(F.count(F.lit(1)).alias("trades"))


def trades_without_bar(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Trades no price line matches on ticker and DATE text = trans_date."""
    days = bars.select(F.col("ticker"), F.col("DATE").alias("trans_date")).distinct()
    return trades.join(per_key_table(days), ["ticker", "trans_date"], "left_anti").select("_id", "ticker", "trans_date", "received_at")


def trades_unknown_clients(trades: DataFrame, holdings: DataFrame) -> DataFrame:
    """Trades whose client_id is null or in no holdings export."""
    clients = holdings.where(F.col("client").isNotNull()).select(F.col("client").alias("client_id")).distinct()
    return trades.join(per_key_table(clients), "client_id", "left_anti").select("_id", "client_id", "ticker", "received_at")


def holdings_unpriced(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Holdings whose ticker is null or has no price line."""
    priced = bars.select("ticker").distinct()
    return holdings.join(per_key_table(priced), "ticker", "left_anti").select("asofdate", "client", "ticker")


def latest_holdings(holdings: DataFrame) -> DataFrame:
    """Each client's rows of its latest valid export date; exact repeats once."""
    valid = holdings.where(F.col("client").isNotNull() & parse_day("asofdate").isNotNull()).distinct()
    latest = valid.groupBy("client").agg(F.max(parse_day("asofdate")).alias("_latest"))
    return (
        valid.join(per_key_table(latest), "client")
        .where(parse_day("asofdate") == F.col("_latest"))
        .select(*HOLDING_COLUMNS)
    )


def duplicate_trade_ids(trades: DataFrame) -> DataFrame:
    """Ids with two or more rows: copies, distinct versions, arrival span.
    Whole rows are compared only for those ids, as most ids have one row."""
    repeated = per_key_table(
        trades.groupBy("_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") >= 2)
    )
    ids = repeated.select(F.col("_id").alias("_repeated"))
    rows = trades.select(*TRADE_COLUMNS).join(ids, F.col("_id").eqNullSafe(F.col("_repeated")), "left_semi")
    versions = rows.distinct().groupBy(F.col("_id").alias("_repeated")).agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(versions, F.col("_id").eqNullSafe(F.col("_repeated"))).select(
        "_id", "copies", "versions", "first_received_at", "last_received_at"
    )


def latest_trade_versions(trades: DataFrame) -> DataFrame:
    """One row per _id: the latest arrival; exact replays once; rows tied on
    received_at are settled by the smallest other columns in table order,
    nulls first.  One partial aggregation over a struct keyed by the negated
    arrival time, so a replayed id costs no more than any other."""
    others = [c for c in TRADE_TEXT_COLUMNS if c != "_id"]
    pick = F.min(F.struct((-F.unix_micros("received_at")).alias("neg_received"), *others)).alias("pick")
    return trades.groupBy("_id").agg(pick).select(
        "_id",
        *[F.col(f"pick.{c}").alias(c) for c in others],
        F.timestamp_micros(-F.col("pick.neg_received")).alias("received_at"),
    )


def quarantine_reason() -> F.Column:
    """The first check a trade fails, or NULL when the rating can use it."""
    flag = F.col("fullfilled")
    kind = F.col("trans_type")
    amount = parse_number(rated_amount("fullfilled", "book_value", "ask_price"))
    return (
        F.when(flag.isNull() | ~flag.isin("true", "false"), F.lit("flag"))
        .when(kind.isNull() | ~kind.isin("buy", "sell"), F.lit("type"))
        .when(parse_day("trans_date").isNull(), F.lit("date"))
        .when(amount.isNull(), F.lit("amount"))
        .when(F.col("client_id").isNull(), F.lit("client"))
    )


def quarantined_trades(trades: DataFrame) -> DataFrame:
    """Trades the rating cannot use, each with its first failing reason."""
    return trades.select(*TRADE_COLUMNS, quarantine_reason().alias("reason")).where(F.col("reason").isNotNull())


def heavy_hitter_clients(trades: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients placing at least ``share`` of all trade rows.

    Counts are exact (a partial aggregation per client, combined map-side);
    the total is a scalar subquery, so nothing is collected to the driver.
    """
    total = trades.select(F.count(F.lit(1))).scalar()
    counts = trades.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "client_id", F.col("n").cast("double").alias("trades"), (F.col("n") / total).alias("share")
    )


def approx_distinct_clients(trades: DataFrame, precision: int = 14) -> DataFrame:
    """Per ticker, an estimate of its distinct non-null client ids from a
    HyperLogLog sketch of ``2**precision`` registers."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("client_id", precision))
    return trades.groupBy("ticker").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("clients"))
