import datetime as dt
import os

from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators import prices as P
from closingbell.operators import trades as T
from closingbell.plans import daily, trade_versions
from closingbell.streaming import jobs

T0 = dt.datetime(2017, 3, 6, 12, 0, 0)


def land(spark, folder, batches, schema):
    """Write each batch as its own Parquet file, in arrival order."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"batch={i:03d}"))


def trade(_id, ticker, book, received, flag="true", client="C000000001"):
    # Made-up client trade.
    return (_id, client, ticker, "buy", flag, book, book, "10", "2017-03-03", None, received)


def test_trade_versions_stream_keeps_latest_arrival(spark, scratch):
    a, b = "a" * 24, "b" * 24
    batches = [
        [trade(a, "AAA", "1.00", T0), trade(b, "BBB", "2.00", T0)],
        [trade(a, "AAA", "1.50", T0 + dt.timedelta(hours=2)), trade(b, "BBB", "2.00", T0)],  # amendment, replay
        [trade(a, "AAA", "1.25", T0 + dt.timedelta(hours=1))],  # an older version arriving late
    ]
    landing = os.path.join(scratch, "landing")
    for i, rows in enumerate(batches):
        land(spark, os.path.join(landing, f"{i}"), [rows], schemas.TRADES)
    source = jobs.landing_stream(spark, os.path.join(landing, "*", "*"), schemas.TRADES, files_per_batch=1)
    table = os.path.join(scratch, "versions")
    query = jobs.start_trade_version_stream(source, table, os.path.join(scratch, "chk"), available_now=True)
    query.awaitTermination()
    got = {r["_id"]: r["book_value"] for r in trade_versions.current_trades(spark, table).collect()}
    assert got == {a: "1.50", b: "2.00"}
    every = spark.createDataFrame([r for rows in batches for r in rows], schemas.TRADES)
    expected = {r["_id"]: r["book_value"] for r in T.latest_trade_versions(every).collect()}
    assert got == expected


def test_rating_stream_restart_rates_each_trade_once(spark, scratch):
    bars = spark.createDataFrame(
        [("AAA", "2017-03-03", "1", "1", "1", "2.00", "5", T0)], schemas.DAILY_BARS
    )
    landing = os.path.join(scratch, "landing")
    sink, chk = os.path.join(scratch, "sink"), os.path.join(scratch, "chk")
    first = [[trade("c" * 24, "AAA", "1.90", T0)], [trade("d" * 24, "AAA", "1.50", T0, flag="false")]]
    for i, rows in enumerate(first):
        land(spark, os.path.join(landing, f"{i}"), [rows], schemas.TRADES)
    source = jobs.landing_stream(spark, os.path.join(landing, "*", "*"), schemas.TRADES, files_per_batch=1)
    jobs.start_rating_stream(source, bars, sink, chk, available_now=True).awaitTermination()
    land(spark, os.path.join(landing, "2"), [[trade("e" * 24, "ZZZ", "1.00", T0)]], schemas.TRADES)
    source = jobs.landing_stream(spark, os.path.join(landing, "*", "*"), schemas.TRADES, files_per_batch=1)
    jobs.start_rating_stream(source, bars, sink, chk, available_now=True).awaitTermination()
    got = sorted((r["_id"], r["analysis"]) for r in spark.read.parquet(sink).collect())
    assert got == [
        ("c" * 24, "good deal 10 percent "),
        ("d" * 24, "planning to short it (almost 30 percent drop)"),
        ("e" * 24, None),  # no bar that day
    ]


def test_snapshot_stream_equals_batch_rebuild(spark, scratch):
    def line(ticker, day, close, loaded):
        # Made-up bar line.
        return (ticker, day, "1", "2", "0.5", close, "100", loaded)

    batches = [
        [line("AAA", f"2017-03-0{d}", "1.0", T0) for d in range(1, 4)] + [line("BBB", "2016-12-30", "3.0", T0)],
        [line("AAA", "2017-03-02", "1.1", T0 + dt.timedelta(days=1)),  # a correction
         line("BBB", "2017-01-03", "3.5", T0 + dt.timedelta(days=1)),  # a late line, new month and year
         line("BBB", "2017-02-30", "9.9", T0 + dt.timedelta(days=1))],  # an impossible date
    ]
    landing = os.path.join(scratch, "landing")
    for i, rows in enumerate(batches):
        land(spark, os.path.join(landing, f"{i}"), [rows], schemas.DAILY_BARS)
    source = jobs.landing_stream(spark, os.path.join(landing, "*", "*"), schemas.DAILY_BARS, files_per_batch=1)
    store = os.path.join(scratch, "store")
    jobs.start_snapshot_stream(source, store, os.path.join(scratch, "chk"), available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in daily.read_prices(spark, store).collect())
    every = spark.createDataFrame([r for rows in batches for r in rows], schemas.DAILY_BARS)
    expected = sorted(tuple(r) for r in P.consolidated_snapshots(every).collect())
    assert got == expected
    assert ("2017-03-02", "1", "2", "0.5", "1.1") in {tuple(r)[:5] for r in got}


def test_files_that_arrived_together_are_one_batch(spark, scratch):
    landing, chk = os.path.join(scratch, "landing"), os.path.join(scratch, "chk")
    # Made-up client trades.
    for i in range(3):
        land(spark, os.path.join(landing, f"{i}"), [[trade(f"{i}" * 24, "AAA", "1.00", T0)]], schemas.TRADES)
    source = jobs.landing_stream(spark, os.path.join(landing, "*", "*"), schemas.TRADES)
    table = os.path.join(scratch, "versions")
    jobs.start_trade_version_stream(source, table, chk, available_now=True).awaitTermination()
    assert trade_versions.current_trades(spark, table).count() == 3
    assert [f for f in os.listdir(os.path.join(chk, "commits")) if f.isdigit()] == ["0"]


def test_arriving_lines_are_merged_once(spark, scratch, monkeypatch):
    merge, seen = P.latest_fetch_per_day, []
    monkeypatch.setattr(P, "latest_fetch_per_day", lambda *a: seen.append(a) or merge(*a))
    # Made-up bar lines: a repeat, a correction, a null value and a ticker without a readable date.
    rows = [("AAA", "2017-03-01", "1", "2", "1", "1.0", None, T0)] * 2 + [
        ("AAA", "2017-03-01", "1", "2", "1", "1.5", None, T0 + dt.timedelta(days=1)),
        ("BBB", "2017-03-02", "1", "2", "1", "3.0", "5", T0),
        ("CCC", "2017-02-30", "1", "2", "1", "3.0", "5", T0),
    ]
    lines = spark.createDataFrame(rows, schemas.DAILY_BARS)
    later = lines.where("ticker = 'AAA'").withColumn("DATE", F.lit("never"))  # touches AAA, changes nothing
    for batch in (lines, lines, later):
        jobs.update_snapshots(batch, scratch)
    assert len(seen) == 3
    assert sorted(daily.read_prices(spark, scratch).collect()) == sorted(P.consolidated_snapshots(lines).collect())
