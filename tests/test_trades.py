import datetime as dt
import os
from collections import Counter

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from builders import LOADED, fixture_bars
from closingbell import schemas
from closingbell.functions.rating import FILLED_LABELS, OPEN_LABELS
from closingbell.operators import trades as T
from closingbell.plans import trade_store
from closingbell.plans import trade_versions as V
from closingbell.sinks import tables as sinks

T1, T2, T3 = FILLED_LABELS
N1, N2, N3 = OPEN_LABELS

# Made-up trades: (id, client, ticker, type, flag, book, ask, date, expected)
CASES = [
    ("t01", "c1", "AAA", "buy", "true", "95", "1", "2017-03-03", T1),
    ("t02", "c1", "AAA", "buy", "true", "90", "1", "2017-03-03", T2),
    ("t03", "c1", "AAA", "buy", "true", "70", "1", "2017-03-03", "N/A"),
    ("t04", "c1", "AAA", "buy", "true", "100", "1", "2017-03-03", "N/A"),
    ("t05", "c2", "AAA", "sell", "true", "101", "1", "2017-03-03", T3),
    ("t06", "c9", "AAA", "buy", "false", "1", "95", "2017-03-03", N1),
    ("t07", "c1", "AAA", "buy", "false", "1", "80", "2017-03-03", N2),
    ("t08", "c1", "AAA", "sell", "false", "1", "120", "2017-03-03", N3),
    ("t09", "c1", "AAA", "buy", "true", "5", "1", "2017-03-02", T3),
    ("t10", "c1", "AAA", "buy", "true", "0", "1", "2017-03-02", "N/A"),
    ("t11", "c1", "AAA", "buy", "true", "95", "1", "2017-03-04", None),
    ("t12", "c1", "AAA", "buy", "TRUE", "95", "1", "2017-03-03", None),
    ("t13", "c1", "BBB", "buy", "true", "20", "1", "2017-01-03", T1),
    ("t14", "c1", "AAA", "buy", "true", " 95 ", "1", "2017-03-03", T1),
    ("t15", "c1", "AAA", "buy", "true", "n/a", "1", "2017-03-03", None),
]


def trades(spark):
    rows = [(i, c, t, ty, f, b, a, "1", d, None, LOADED) for i, c, t, ty, f, b, a, d, _ in CASES]
    return spark.createDataFrame(rows, schemas.TRADES)


def holdings(spark):
    # Made-up client holdings.
    rows = [
        ("2017-03-03", "AAA", "Alpha", "10", "c1", "1000.00", "usd"),
        ("2017-03-03", "AAA", "Alpha", "5", "c2", "500.00", "usd"),
        ("2017-03-03", "BBB", "Beta", "2", "c2", "41.00", "usd"),
    ]
    return spark.createDataFrame(rows, schemas.HOLDINGS)


def test_trades_of_a_busy_client_are_paired_by_several_tasks(spark):
    # Made-up trades: forty of one client, and one each of a client without holdings and of none.
    ids = [(f"b{i:02d}", "c2") for i in range(40)] + [("x", "c9"), ("y", None)]
    rows = [(i, c, "AAA", "buy", "true", "95", "1", "1", "2017-03-03", None, LOADED) for i, c in ids]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        paired = T.trades_with_clients(spark.createDataFrame(rows, schemas.TRADES), holdings(spark), slice_rows=4)
        got = paired.select("_id", "client_id", "holding_ticker", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert Counter((r["_id"], r["holding_ticker"]) for r in got) == Counter(
        [(i, t) for i, c in ids if c == "c2" for t in ("AAA", "BBB")] + [("x", None), ("y", None)]
    )
    assert len({r["task"] for r in got if r["client_id"] == "c2"}) > 1


def test_labels(spark):
    got = {r["_id"]: r["analysis"] for r in T.rate_trades(trades(spark), fixture_bars(spark)).collect()}
    assert got == {c[0]: c[8] for c in CASES}


def test_holdings_repeat_trades(spark):
    rated = T.rate_trades_with_holdings(trades(spark), holdings(spark), fixture_bars(spark)).collect()
    counts = Counter(r["_id"] for r in rated)
    assert counts["t05"] == 2 and counts["t06"] == 1 and counts["t01"] == 1
    assert len(rated) == len(CASES) + 1
    joined = T.trades_with_clients(trades(spark), holdings(spark))
    assert joined.count() == len(CASES) + 1
    assert joined.columns[-7:] == ["asofdate", "holding_ticker", "company_name", "volume", "client", "value_usd", "acc_type"]


def test_fulfilled_buys_and_ticker_filter(spark):
    buys = {r["_id"] for r in T.fulfilled_buys(trades(spark)).collect()}
    assert buys == {"t01", "t02", "t03", "t04", "t09", "t10", "t11", "t13", "t14", "t15"}
    assert T.trades_for_ticker(trades(spark), holdings(spark), "BBB").count() == 1


def test_quarantine_reasons(spark):
    reasons = {r["_id"]: r["reason"] for r in T.quarantined_trades(trades(spark)).collect()}
    assert reasons == {"t12": "flag", "t15": "amount"}


def test_latest_versions(spark):
    import datetime as dt

    rows = [
        ("x", "c1", "AAA", "buy", "false", None, "10", "1", "2017-03-03", None, dt.datetime(2017, 3, 3)),
        ("x", "c1", "AAA", "buy", "true", "9", "10", "1", "2017-03-03", "2017-03-05", dt.datetime(2017, 3, 5)),
        ("x", "c1", "AAA", "buy", "true", "9", "10", "1", "2017-03-03", "2017-03-05", dt.datetime(2017, 3, 5)),
    ]
    df = spark.createDataFrame(rows, schemas.TRADES)
    latest = T.latest_trade_versions(df).collect()
    assert len(latest) == 1 and latest[0]["fullfilled"] == "true"
    dup = T.duplicate_trade_ids(df).first()
    assert (dup["copies"], dup["versions"]) == (3, 2)


def test_whole_rows_are_compared_only_for_repeated_ids(spark, capsys):
    # Made-up trades: an id with two versions, a repeated null id, a single id.
    rows = [(i, "c1", "AAA", "buy", flag, "9", "10", "1", "2017-03-03", None, LOADED)
            for i, flag in (("x", "true"), ("x", "false"), (None, "true"), (None, "true"), ("y", "true"))]
    dup = T.duplicate_trade_ids(spark.createDataFrame(rows, schemas.TRADES))
    assert {(r["_id"], r["copies"], r["versions"]) for r in dup.collect()} == {("x", 2, 2), (None, 2, 1)}
    dup.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_later_trades_with_the_last_consumed_time_are_rated_once(spark, scratch):
    every = trades(spark)  # all of them arrive at one time
    for arrived in (every.where("_id <= 't05'"), every, every):
        trade_store.rate_new_trades(arrived, fixture_bars(spark), scratch)
        assert sorted(r._id for r in trade_store.read_ratings(spark, scratch).collect()) == sorted(r._id for r in arrived.collect())


def test_heavy_hitters_exact_share(spark):
    rows = [(str(i), "big" if i % 3 == 0 else f"c{i}", "AAA", "buy", "true", "1", "1", "1", "2017-03-03", None, LOADED) for i in range(300)]
    df = spark.createDataFrame(rows, schemas.TRADES)
    got = {r["client_id"]: r for r in T.heavy_hitter_clients(df, share=0.05).collect()}
    assert set(got) == {"big"} and got["big"]["trades"] == 100.0


def test_unknown_clients_and_missing_bars(spark):
    known = {r.client for r in holdings(spark).collect()}
    found = T.trades_unknown_clients(trades(spark), holdings(spark))
    assert sorted(r._id for r in found.collect()) == sorted(r._id for r in trades(spark).collect() if r.client_id not in known)
    missing = {r._id for r in T.trades_without_bar(trades(spark), fixture_bars(spark)).collect()}
    assert "t11" in missing and not missing & {"t01", "t05", "t10"}


def test_trades_are_not_shuffled_for_small_tables_and_hot_clients_split(spark):
    hot = spark.range(0, 300_000, 1, 8).selectExpr(
        "cast(id as string) _id", "if(id % 10 < 9, 'c1', cast(id as string)) client_id", "uuid() ticker", "current_timestamp() received_at"
    )

    def plan(**conf):
        before = {k: spark.conf.get(k) for k in conf}
        try:
            for k, v in conf.items():
                spark.conf.set(k, v)
            found = T.trades_unknown_clients(hot, holdings(spark))
            found.collect()
            return found._jdf.queryExecution().executedPlan().toString()
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)

    assert "hashpartitioning" not in plan()
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    assert "skew=true" in plan(**{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}, **small)


def test_stored_trades_resolve_versions_in_any_order(spark, scratch):
    hour = lambda n: dt.datetime(2026, 7, 1, n)
    row = lambda i, price, n: (i, "C1", "AAA", "buy", "true", price, None, "1", "2026-07-01", None, hour(n))
    batches = [[row("a", "3", 3), row("b", "1", 1)], [row("a", "1", 1), row("b", "2", 2)], [row("a", "2", 2), row("c", "9", 0)]]
    current = lambda: {r["_id"]: r.book_value for r in V.current_trades(spark, scratch).collect()}
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")}
    assert current() == {}
    want = [{"a": "3", "b": "1"}, {"a": "3", "b": "2"}, {"a": "3", "b": "2", "c": "9"}]
    for rows, expected in zip(batches, want):
        before = files()
        V.append_versions(spark.createDataFrame(rows, schemas.TRADES), scratch)
        assert current() == expected
        # A batch adds files with its own rows and leaves the others alone.
        added = files() - before
        assert before <= files() and spark.read.parquet(*added).count() == len(rows)
        V.compact(spark, scratch)
        assert current() == expected
    V.append_versions(spark.createDataFrame(batches[0], schemas.TRADES), scratch)
    assert current() == want[-1]
    # A compaction that stopped before it was recorded changes nothing.
    now = V.generation(spark, scratch)
    V.current_trades(spark, scratch).limit(1).withColumn("generation", F.lit(now + 1)).write.partitionBy("generation").mode("append").parquet(f"{scratch}/versions")
    assert current() == want[-1]


def test_stored_ratings_of_other_tickers_stay_and_each_batch_is_written_once(spark, scratch, monkeypatch):
    save, seen, path = DataFrameWriter.save, [], f"{scratch}/ratings"
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, to: seen.append(to) or save(self, to))
    # Made-up trades: besides the usual ones, a null ticker and an id that comes twice.
    odd = [(i, "c2", t, "buy", "true", "95", "1", "1", "2017-03-03", None, LOADED) for i, t in (("z", None), ("x", "AAA"), ("x", "AAA"))]
    every = trades(spark).unionByName(spark.createDataFrame(odd, schemas.TRADES))
    rated = lambda rows: Counter(T.rate_trades_with_holdings(rows, holdings(spark), fixture_bars(spark)).collect())
    stored = lambda: Counter(sinks.read_stored(spark, path, schemas.TRADE_RATINGS, key_col="ticker_key").collect())
    early = every.where("_id > 't03'")
    trade_store.store_ratings(early, holdings(spark), fixture_bars(spark), path)
    assert stored() == rated(early)
    for rows in (every.where("ticker = 'AAA'"), every.where("ticker = 'AAA'"), every.limit(0)):
        trade_store.store_ratings(rows, holdings(spark), fixture_bars(spark), path)
        assert stored() == rated(every)
    assert seen == [path] * 4
