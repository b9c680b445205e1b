import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import LOADED, bars_frame, fixture_bars
from closingbell import schemas
from closingbell.operators import prices as P
from closingbell.operators import quality as Q
from closingbell.sources import tables


def label_counts(df):
    return Counter((r["ticker"], r["snapshot_type"]) for r in df.collect())


def test_snapshot_counts_per_ticker(spark):
    snaps = P.price_snapshots(P.dated_lines(fixture_bars(spark)))
    counts = label_counts(snaps)
    assert counts[("AAA", "current_year")] == 6
    assert counts[("AAA", "prev_year")] == 4
    assert counts[("AAA", "current_month")] == 3
    assert counts[("AAA", "prev_month")] == 3
    assert counts[("AAA", "tmp")] == 10
    assert counts[("BBB", "current_year")] == 1
    assert counts[("BBB", "prev_year")] == 2
    assert counts[("BBB", "current_month")] == 1
    assert counts[("BBB", "prev_month")] == 1
    assert counts[("BBB", "tmp")] == 3
    assert counts[("CCC", "current_year")] == 1
    assert counts[("CCC", "prev_year")] == 0
    assert counts[("CCC", "prev_month")] == 0
    assert sum(counts.values()) == 26 + 8 + 3


def test_null_values_become_zero_and_ids(spark):
    snaps = P.price_snapshots(P.dated_lines(fixture_bars(spark)))
    rows = {r["_id"]: r for r in snaps.where(F.col("asofDate") == "2017-03-01").collect()}
    assert set(rows) == {"AAA20170301CY", "AAA20170301CM", "AAA20170301tmp"}
    for r in rows.values():
        assert r["open"] == "0" and r["trade_volume"] == "0"
    assert list(snaps.columns) == schemas.SNAPSHOT_COLUMNS


def test_row_order_and_partitioning_do_not_matter(spark):
    bars = fixture_bars(spark)
    base = Counter(P.price_snapshots(P.dated_lines(bars)).collect())
    shuffled = bars.orderBy(F.rand(7)).repartition(5)
    assert Counter(P.price_snapshots(P.dated_lines(shuffled)).collect()) == base


def test_one_pass_equals_union_of_single_labels(spark):
    dated = P.dated_lines(fixture_bars(spark))
    whole = Counter(P.price_snapshots(dated).collect())
    parts = Counter()
    for label in P.PERIOD_LABELS:
        parts.update(P.snapshot_rows(P.period_snapshots(dated, [label])).collect())
    parts.update(P.snapshot_rows(P.latest_lines(dated, 10)).collect())
    assert whole == parts


def test_current_month_within_current_year_and_years_disjoint(spark):
    snaps = P.price_snapshots(P.dated_lines(fixture_bars(spark)))
    by = {}
    for r in snaps.collect():
        by.setdefault(r["snapshot_type"], set()).add((r["ticker"], r["asofDate"]))
    assert by["current_month"] <= by["current_year"]
    assert not (by["current_year"] & by["prev_year"])


def test_bad_dates_dropped_and_quarantined(spark):
    # Made-up dirty lines: empty, unpadded, impossible, other layout, padded.
    odd = "DATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n2017-03-03,1,1,1,1,1\n,1,1,1,1,1\n2017-3-1,1,1,1,1,1\n2017-02-30,1,1,1,1,1\n03/01/2017,1,1,1,1,1\n 2017-03-02,1,1,1,1,1\n"
    bars = bars_frame(spark, {"ODD": odd})
    assert P.dated_lines(bars).count() == 1
    assert Q.quarantined_bars(bars).count() == 5
    assert P.price_snapshots(P.dated_lines(bars)).count() == 3
    empty = spark.createDataFrame([("ODD", "", " 1", "", "1", "1", "1", LOADED)], schemas.DAILY_BARS)
    row = P.clean_prices(empty).first()
    assert (row["DATE"], row["OPEN"], row["HIGH"]) == ("", " 1", "")


def test_null_date_shows_zero_in_clean(spark):
    bars = spark.createDataFrame([("ZZ", None, None, "1", "1", "1", "1", LOADED)], schemas.DAILY_BARS)
    row = P.clean_prices(bars).first()
    assert row["DATE"] == "0" and row["OPEN"] == "0"


def test_latest_load_wins_and_ties(spark):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    rows = [
        ("T", "2020-01-02", "1", "1", "1", "1", "1", early),
        ("T", "2020-01-02", "2", "2", "2", "2", "2", late),
        ("T", "2020-01-02", "2", "2", "2", "2", "2", late),
        ("T", "2020-01-03", "5", "5", "5", "5", "5", late),
        ("T", "2020-01-03", None, "5", "5", "5", "5", late),
    ]
    bars = spark.createDataFrame(rows, schemas.DAILY_BARS)
    got = {r["DATE"]: r for r in P.latest_fetch_per_day(bars).collect()}
    assert got["2020-01-02"]["OPEN"] == "2"
    assert got["2020-01-03"]["OPEN"] is None
    assert got["2020-01-03"]["fetched_at"] == late


def test_anchor_periods_skip_gaps(spark):
    report = {r["ticker"]: r for r in P.anchor_period_report(P.dated_lines(fixture_bars(spark))).collect()}
    assert (report["AAA"]["anchor_year"], report["AAA"]["prev_year"]) == ("2017", "2015")
    assert report["AAA"]["prev_month"] == "201701"
    assert report["BBB"]["prev_month"] == "201612"
    assert report["CCC"]["prev_year"] is None and report["CCC"]["bars"] == 1


def test_duplicate_ids_found(spark):
    bars = fixture_bars(spark).unionByName(bars_frame(spark, {"CCC": "DATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n2017-03-03,5.00,5.50,4.50,5.30,2\n"}))
    dups = {r["_id"]: r["copies"] for r in P.duplicate_snapshot_ids(P.price_snapshots(P.dated_lines(bars))).collect()}
    assert dups == {"CCC20170303CY": 2, "CCC20170303CM": 2, "CCC20170303tmp": 2}


def test_plan_has_no_python_and_limits_before_shuffle(spark):
    snaps = P.price_snapshots(P.dated_lines(fixture_bars(spark)))
    plan = snaps._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    latest = P.latest_lines(P.dated_lines(fixture_bars(spark)), 10)
    assert "WindowGroupLimit" in latest._jdf.queryExecution().executedPlan().toString()


def test_lines_are_merged_once_for_all_snapshots(spark):
    snaps = P.consolidated_snapshots(fixture_bars(spark))
    snaps.collect()
    plan = snaps._jdf.queryExecution().executedPlan().toString()
    # Anchors and snapshots read the merged bars; neither reads or merges the loaded lines again.
    assert "LocalTableScan" not in plan and "Scan ExistingRDD" not in plan
    assert "neg_fetched" not in plan and "FileScan parquet" in plan


def test_spread_tables_keep_pushdown_and_pruning(spark, data_root):
    bars = tables.daily_bars(spark, os.path.join(data_root, "sf0.001"))
    picked = bars.where(F.col("ticker") == "XQZ").select("ticker", "CLOSE")
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ticker,XQZ)" in plan
    assert "ReadSchema: struct<ticker:string,CLOSE:string" in plan
