"""News items and inventory numbers from download folders, and holdings valued
at their last close.  All rows are made up for the tests."""

import csv
import datetime as dt
import io
import os
import random
from collections import Counter

import duckdb
import pytest

from closingbell import schemas
from closingbell.operators.asof import in_ranges, last_known
from closingbell.plans.downloads import daily_run_from_downloads, downloaded_inputs, json_rows
from closingbell.plans.inventory import INVENTORY_CONSOLIDATION_SQL
from closingbell.plans.inventory_ids import company_exports, inventory_row_ids_stable, number_exports
from closingbell.plans.news import ingest_news, news_file_ingest
from closingbell.plans.options import OPTION_CONTRACT_CONSOLIDATION_SQL
from closingbell.plans.price_store import DAILY_RUN_SQL
from closingbell.plans.trades import TRADE_RATING_CONSOLIDATION_SQL
from closingbell.plans.valuation import value_holdings
from closingbell.sinks import tables as sinks

DAY = dt.datetime(2027, 1, 2, 4, 0)


def folder(spark, *files):
    rows = [(i, path, kind, DAY + dt.timedelta(days=day, seconds=i), body) for i, (path, kind, day, body) in enumerate(files)]
    return spark.createDataFrame(rows, schemas.FETCHED_FILES)


def items_by_csv(files):
    """What Python's csv module reads from the news files."""
    out = set()
    for path, body in files:
        rows = list(csv.reader(io.StringIO(body.replace("\r\n", "\n"), newline="")))
        at = next((i for i, r in enumerate(rows) if "TITLE" in r), None)
        for row in rows[at + 1 :] if at is not None else []:
            if row:
                value = dict(zip(rows[at], row))
                out.add((path.split("/")[0], *(value.get(x) or None for x in schemas.NEWS.fieldNames()[1:])))
    return out


NEWS = 'COUNT: 3,PAGE: 1\nTITLE,PUBLICATION_DATE,URL,SUMMARY\n"Up, ""again""",2026-12-30,u1,"first\nsecond, third\n\nlast"\n\nPlain,,u2, spaces kept \n"",2026-12-31,"u""3",""\n'


def test_news_values_span_lines_as_csv_reads_them(spark, scratch):
    files = [
        ("AAA/news.csv", "news", 0, NEWS),
        ("BBB/news.csv", "news", 0, NEWS.replace("\n", "\r\n").replace("first\r\nsecond, third\r\n\r\nlast", "one\nline")),
        ("CCC/news.csv", "news", 0, "SUMMARY,TITLE,PUBLICATION_DATE,URL\nother order,Title,day,url"),
        ("DDD/news.csv", "news", 0, ""),
        ("EEE/news.csv", "news", 0, "COUNT: 0\nTITLE,PUBLICATION_DATE,URL,SUMMARY\n"),
        ("AAA/news.csv", "news", 1, NEWS.replace("Plain", "Edited")),
        ("AAA/price.csv", "price", 0, "DATE,CLOSE\n2026-12-30,1\n"),
    ]
    table = folder(spark, *files)
    for _ in range(2):  # the second run adds nothing
        ingest_news(table, scratch)
        items = sinks.read_stored(spark, f"{scratch}/items", schemas.NEWS).collect()
        assert len(items) == len(set(items))
        assert set(map(tuple, items)) == items_by_csv([(f[0], f[3]) for f in files if f[1] == "news"])
        bare = sinks.read_stored(spark, f"{scratch}/files", schemas.BARE_FILES).collect()
        assert {(r.path, r.status) for r in bare} == {("DDD/news.csv", "empty"), ("EEE/news.csv", "header_only")} and len(bare) == 2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_news_of_a_download_folder(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    files = spark.read.parquet(f"{data_dir}/download_folder.parquet").where("kind = 'news'").select("path", "body").collect()
    items = news_file_ingest(spark, data_dir).collect()
    assert set(map(tuple, items)) == items_by_csv(files) and len(items) == len(set(items)) > 0


HEADER = "COUNT: 2\nTICKER,NAME,LEI,CIK,LATEST_FILING_DATE\n"


def test_later_exports_change_no_inventory_number(spark, scratch):
    first = HEADER + 'BBB,"Bee, Inc",,001,\nAAA,Ay,,002,\nAAA,Ay,,002,\n'
    files = [
        ("companies-00.csv", "companies", 0, first),
        ("companies-00.csv", "companies", 0, ""),  # a failed retry
        ("companies-00.csv", "companies", 7, HEADER + "AAA,Ay,,002,\nBBB,Bee Renamed,,001,\n"),
        ("companies-01.csv", "companies", 7, HEADER + "AAB,New,,003,\n"),
        ("companies-00.csv", "companies", 14, first),
    ]
    exports = company_exports(folder(spark, *files))
    numbered = []
    for day in ("2027-01-02", "2027-01-09", "2027-01-16", "2027-01-16"):
        rows = number_exports(exports.where(exports.export_date <= day), f"{scratch}/numbers").collect()
        numbered.append(sorted((r.export_date, r._id, r.ticker, r.company_name) for r in rows))
    one = [("2027-01-02", 0, "AAA", "Ay"), ("2027-01-02", 1, "AAA", "Ay"), ("2027-01-02", 2, "BBB", "Bee, Inc")]
    two = [("2027-01-09", 0, "AAA", "Ay"), ("2027-01-09", 3, "AAB", "New"), ("2027-01-09", 4, "BBB", "Bee Renamed")]
    three = [("2027-01-16", *r[1:]) for r in one]
    assert numbered == [one, one + two, one + two + three, one + two + three]


def test_all_exports_at_once_get_the_numbers_of_daily_runs(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    exports = company_exports(spark.read.parquet(f"{data_dir}/download_folder.parquet"))
    daily, at_once = inventory_row_ids_stable(spark, data_dir).collect(), number_exports(exports, f"{scratch}/numbers").collect()
    assert sorted(daily) == sorted(at_once) and len(daily) == exports.count() > 0
    assert {r._id for r in daily} == set(range(len({r._id for r in daily})))


@pytest.fixture()
def small_ranges(spark):
    """Keep ranges apart that are small enough to be merged."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_last_values_are_carried_across_tasks(spark, small_ranges):
    rng = random.Random(4)
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    known = {("HOT", n): f"h{n}" for n in rng.sample(range(4000), 900)} | {(k, rng.randrange(4000)): "v" for k in "abc"}
    asked = {("HOT", rng.randrange(-9, 4000)) for _ in range(900)} | {(k, n) for k in "abcd" for n in (0, 2000, 4000)}
    known_df = spark.createDataFrame([(k, day(n), v) for (k, n), v in known.items()], "key string, day date, value string")
    asked_df = spark.createDataFrame([(k, day(n)) for k, n in asked] + [("HOT", None), (None, day(1))], "key string, day date")
    assert in_ranges(asked_df, known_df).where("key = 'HOT'").select("range").distinct().count() > 1
    want = {}
    for k, n in asked:
        days = [m for (key, m) in known if key == k and m <= n]
        if days:
            want[k, day(n)] = known[k, max(days)]
    assert {(r.key, r.day): r.value for r in last_known(asked_df, known_df).collect()} == want


def test_holdings_take_the_last_close_above_zero(spark):
    closes = [("AAA", "2026-12-28", "10.50"), ("AAA", "2026-12-30", "0"), ("AAA", "2027-01-04", "99"), ("BBB", "2019-01-02", " 2.")]
    bars = spark.createDataFrame([(t, d, None, None, None, c, None, DAY) for t, d, c in closes], schemas.DAILY_BARS)
    held = [("2026-12-31", "AAA", "10"), ("2026-12-31", "AAA", "10"), ("2026-12-31", "BBB", "1e3"), ("2026-12-27", "AAA", "1"), ("31/12/2026", "AAA", "1"), ("2026-12-31", None, "1"), ("2026-12-31", "BBB", "-4 ")]
    holdings = spark.createDataFrame([(d, t, None, v, "C1", None, None) for d, t, v in held], schemas.HOLDINGS)
    got = Counter((r.ticker, r.asofdate, r.volume, r.price_date, r.close, r.market_value) for r in value_holdings(holdings, bars).collect())
    assert got == {
        ("AAA", "2026-12-31", "10", "2026-12-28", "10.50", 105.0): 2,
        ("BBB", "2026-12-31", "1e3", "2019-01-02", " 2.", None): 1,
        ("BBB", "2026-12-31", "-4 ", "2019-01-02", " 2.", -8.0): 1,
        ("AAA", "2026-12-27", "1", None, None, None): 1,
        ("AAA", "31/12/2026", "1", None, None, None): 1,
        (None, "2026-12-31", "1", None, None, None): 1,
    }


def test_json_lines_keep_bare_values_as_text(spark):
    body = '{"client": "C1", "volume": 10.50, "acc_type": true}\nno object\n[1]\n\n{"client": "C2", "volume": null\n{"ticker": "AAA"}\r\n'
    rows = json_rows(folder(spark, ("client_acc_detail-00-000.json", "clients", 0, body)), "clients", schemas.HOLDINGS).collect()
    assert {(r.client, r.volume, r.acc_type, r.ticker) for r in rows} == {("C1", "10.50", "true", None), (None, None, None, "AAA")}


def test_daily_run_over_a_download_folder_equals_the_jobs_over_its_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    inputs = downloaded_inputs(spark.read.parquet(f"{data_dir}/download_folder.parquet"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    tables = {"daily_bars": inputs.bars, "ticker_list": inputs.listed, "companies": inputs.companies, "option_listings": inputs.listings, "trades": inputs.trades, "holdings": inputs.holdings}
    for name, table in tables.items():
        con.register(name, table.toArrow())
    got = daily_run_from_downloads(spark, data_dir).toArrow()
    con.register("got", got)
    expected = {"price": DAILY_RUN_SQL, "inventory": INVENTORY_CONSOLIDATION_SQL, "option_contracts": OPTION_CONTRACT_CONSOLIDATION_SQL, "trade_ratings": TRADE_RATING_CONSOLIDATION_SQL}
    for name, sql in expected.items():
        want = con.sql(sql)
        columns = ", ".join(want.columns)
        rows = Counter(con.sql(f"SELECT {columns} FROM got WHERE collection = '{name}'").fetchall())
        assert rows == Counter(want.fetchall()) and rows, name
