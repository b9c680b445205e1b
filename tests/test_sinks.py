import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from builders import bars_frame, fixture_bars
from closingbell import schemas
from closingbell.operators import prices as P
from closingbell.operators import quality as Q
from closingbell.plans import daily
from closingbell.sinks import tables as sinks

ODD_TICKERS = {"BRK B": "DATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n2017-03-03,1,1,1,1,1\n",
               "^GS+P": "DATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n2017-03-03,2,2,2,2,2\n",
               "0700": "DATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n2017-03-03,3,3,3,3,3\n"}


def test_tickers_survive_partitioning(spark, scratch):
    batch = P.consolidated_snapshots(bars_frame(spark, ODD_TICKERS))
    path = f"{scratch}/price"
    sinks.append(batch, path, key_col="ticker_key", key_expr="ticker")
    back = sinks.read_stored(spark, path, schemas.PRICE_SNAPSHOTS, key_col="ticker_key")
    assert {r["ticker"] for r in back.collect()} == set(ODD_TICKERS)
    sinks.append(batch, path, key_col="ticker_key", key_expr="ticker")
    again = sinks.read_stored(spark, path, schemas.PRICE_SNAPSHOTS, key_col="ticker_key")
    assert again.count() == 2 * batch.count()
    assert sinks.delete_key(spark, path, "ticker_key", "^GS+P")
    assert {r["ticker"] for r in sinks.read_stored(spark, path, schemas.PRICE_SNAPSHOTS, key_col="ticker_key").collect()} == {"BRK B", "0700"}


def test_replace_keys_clears_and_is_idempotent(spark, scratch):
    store = scratch
    report = daily.consolidate_prices(fixture_bars(spark), store)
    stored = daily.read_quarantine(spark, store)
    assert report.quarantined_lines == stored.count() == Q.quarantined_bars(fixture_bars(spark)).count()
    first = sorted(daily.read_prices(spark, store).collect())
    daily.consolidate_prices(fixture_bars(spark), store)
    assert sorted(daily.read_prices(spark, store).collect()) == first
    only_aaa = fixture_bars(spark).where(F.col("ticker") == "AAA")
    refreshed = spark.createDataFrame([("AAA",), ("CCC",)], "ticker string")
    report = daily.consolidate_prices(only_aaa, store, refreshed)
    assert report.cleared_tickers == ["CCC"]
    assert {r["ticker"] for r in daily.read_prices(spark, store).collect()} == {"AAA", "BBB"}


def test_duplicate_ids_refused_before_writing(spark, scratch):
    dup = bars_frame(spark, {"AAA": "DATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n2017-03-03,1,1,1,1,1\n2017-03-03,2,2,2,2,2\n"})
    batch = P.price_snapshots(P.dated_lines(dup))
    with pytest.raises(sinks.DuplicateKeyError):
        sinks.replace_keys(batch, f"{scratch}/price", "ticker_key", ["AAA"], key_expr="ticker")
    assert not sinks.table_exists(spark, f"{scratch}/price")


def test_replace_all_idempotent(spark, scratch):
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    sinks.replace_all(df, f"{scratch}/t")
    sinks.replace_all(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_incremental_refresh_equals_full(spark, scratch):
    import datetime as dt

    early = bars_frame(spark, {"AAA": "DATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n2017-03-01,1,1,1,1,1\n"}, dt.datetime(2017, 3, 1))
    late = bars_frame(spark, {"AAA": "DATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n2017-03-01,9,9,9,9,9\n2017-03-02,2,2,2,2,2\n"}, dt.datetime(2017, 3, 3))
    other = bars_frame(spark, {"BBB": "DATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n2017-03-01,5,5,5,5,5\n"}, dt.datetime(2017, 3, 1))
    daily.refresh_since_last_run(early.unionByName(other), scratch)
    report = daily.refresh_since_last_run(early.unionByName(other).unionByName(late), scratch)
    full = P.consolidated_snapshots(early.unionByName(other).unionByName(late))
    assert sorted(daily.read_prices(spark, scratch).collect()) == sorted(full.collect())
    assert report.cleared_tickers == []


def test_replace_keys_keeps_rows_under_a_null_key(spark, scratch):
    from closingbell.sinks import tables as sinks

    batch = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    sinks.replace_keys(batch, f"{scratch}/keyed", "key", batch.select("k"), key_expr="k", unique=None)
    assert sorted(r.v for r in spark.read.parquet(f"{scratch}/keyed").collect()) == [1, 2]


def test_folders_do_not_grow_with_the_keys(spark, scratch):
    path = f"{scratch}/keyed"
    batch = spark.range(1000).selectExpr("concat('T', id) k", "id v")
    sinks.replace_keys(batch, path, "key", batch.select("k"), key_expr="k", unique="v")
    assert len([x for x in os.listdir(path) if "=" in x]) <= 64
    # One key replaced, one cleared, one deleted; all others stay.
    one = spark.createDataFrame([("T1", -1)], "k string, v long")
    assert sinks.replace_keys(one, path, "key", ["T1", "T2"], key_expr="k", unique="v") == ["T2"]
    assert sinks.delete_key(spark, path, "key", "T3")
    assert not sinks.delete_key(spark, path, "key", "T3")
    got = {r.k: r.v for r in sinks.read_stored(spark, path, batch.schema, key_col="key").collect()}
    assert got == {f"T{i}": i for i in range(1000) if i not in (1, 2, 3)} | {"T1": -1}


def test_clearing_the_last_key_leaves_an_empty_table(spark, scratch):
    path = f"{scratch}/keyed"
    batch = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    sinks.replace_keys(batch, path, "key", batch.select("k"), key_expr="k", unique=None)
    assert sinks.delete_key(spark, path, "key", None)
    assert [r.v for r in sinks.read_stored(spark, path, batch.schema, key_col="key").collect()] == [1]
    assert sinks.replace_keys(batch.limit(0), path, "key", ["a"], key_expr="k", unique=None) == ["a"]
    assert sinks.read_stored(spark, path, batch.schema, key_col="key").count() == 0


def test_keyed_writes_do_not_sort_their_rows(spark, scratch, monkeypatch):
    name, save, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.save, []

    def noted(self, path):
        seen.append(spark.conf.get(name, None))
        save(self, path)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    before = spark.conf.get(name, None)
    batch = spark.range(5).selectExpr("concat('T', id) k", "id v")
    sinks.append(batch, f"{scratch}/keyed", key_col="key", key_expr="k")
    sinks.replace_keys(batch, f"{scratch}/keyed", "key", batch.select("k"), key_expr="k", unique="v")
    assert seen == [str(sinks.PARTS)] * 3  # appended, staged and swapped in
    assert spark.conf.get(name, None) == before
    assert sinks.read_stored(spark, f"{scratch}/keyed", batch.schema, key_col="key").count() == 5


def test_batches_that_clear_no_key_are_written_once(spark, scratch, monkeypatch):
    save, seen, path = DataFrameWriter.save, [], f"{scratch}/keyed"

    def noted(self, to):
        seen.append(to)
        save(self, to)

    def put(rows):
        batch = spark.createDataFrame(rows, "k string, v int")
        sinks.replace_keys(batch, path, "key", batch.select("k"), key_expr="k", unique=None, exact=True)
        return sorted(sinks.read_stored(spark, path, batch.schema, key_col="key").collect(), key=str)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    # Enough keys that some share a partition; one is null and one has a row twice.
    every = [(f"T{i}", i) for i in range(200)] + [(None, -1), ("T7", 7)]
    assert put(every) == sorted(spark.createDataFrame(every, "k string, v int").collect(), key=str)
    some = [(None, -2), ("T7", 70), ("T7", 70), ("new", 1)]
    want = [r for r in every if r[0] not in (None, "T7")] + some
    assert [tuple(r) for r in put(some)] == [tuple(r) for r in sorted(spark.createDataFrame(want, "k string, v int").collect(), key=str)]
    assert len(put([])) == len(want)  # an empty batch clears nothing
    assert seen == [path] * 3


def test_a_batch_read_from_its_own_table_that_fails_leaves_it_alone(spark, scratch):
    path = f"{scratch}/keyed"
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    replace = lambda rows: sinks.replace_keys(rows, path, "key", batch.select("k"), key_expr="k", unique=None, exact=True)
    values = lambda: sorted(r.v for r in sinks.read_stored(spark, path, batch.schema, key_col="key").collect())
    replace(batch)
    stored = sinks.read_stored(spark, path, batch.schema, key_col="key")
    replace(stored.withColumn("v", F.col("v") + 10))
    assert values() == [11, 12]
    stored = sinks.read_stored(spark, path, batch.schema, key_col="key")
    with pytest.raises(Exception, match="stopped"):
        replace(stored.withColumn("v", F.when(F.col("k") == "b", F.raise_error(F.lit("stopped")).cast("int")).otherwise(0)))
    assert values() == [11, 12]
