import csv
import datetime as dt
import io
import os

import pytest

from closingbell import schemas
from closingbell.plans import current_bars
from closingbell.plans import files as ingest
from closingbell.sources import files as FL
from closingbell.sources import tables

T0 = dt.datetime(2017, 3, 4, 6, 0, 0)

# Made-up downloads: a preamble line, CRLF line ends, reordered and extra
# columns, a quoted value with a comma and doubled quotes, an empty file,
# a header-only file and a file without a header.
FILES = [
    (1, "AAA/price.csv", "price", "COUNT: 2,PAGE: 1\nDATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n2017-03-03,1,2,0.5,1.5,10\n2017-03-02,,2,0.5, 1.4,\n"),
    (2, "BRK B/price.csv", "price", "DATE,CLOSE,ADJ_CLOSE,OPEN,HIGH,LOW,VOLUME\r\n2017-03-03,5,4.9,4,6,3,100\r\n"),
    (3, "^GS+P/price.csv", "price", ""),
    (4, "0700/price.csv", "price", "COUNT: 0,PAGE: 1\nDATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n"),
    (5, "AAA/options.csv", "options", 'IDENTIFIER,TICKER,EXPIRATION,STRIKE,TYPE\n"O ""1"", x",AAA,2017-06-16,5.00,call\nO2,AAA,,6.00,put\n'),
    (6, "CCC/options.csv", "options", "COUNT: 0,PAGE: 1\nIDENTIFIER,TICKER,EXPIRATION,STRIKE,TYPE\n"),
    (7, "DDD/price.csv", "price", "no header here\n1,2,3\n"),
]


def files(spark):
    return spark.createDataFrame([(i, p, k, T0, b) for i, p, k, b in FILES], schemas.FETCHED_FILES)


def test_classify(spark):
    got = {r["file_id"]: (r["ticker"], r["status"], r["data_lines"]) for r in FL.classify_files(files(spark)).collect()}
    assert got == {
        1: ("AAA", "data", 2), 2: ("BRK B", "data", 1), 3: ("^GS+P", "empty", 0), 4: ("0700", "header_only", 0),
        5: ("AAA", "data", 2), 6: ("CCC", "header_only", 0), 7: ("DDD", "no_header", 0),
    }


def test_preamble(spark):
    got = {r["file_id"]: (r["preamble"], r["header_columns"]) for r in FL.scan_preamble(files(spark)).collect()}
    assert 3 not in got
    assert got[1] == ("COUNT: 2,PAGE: 1", ["DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"])
    assert got[2][0] is None and got[2][1][2] == "ADJ_CLOSE"
    assert got[7] == (None, None)


def test_price_lines_bind_by_name(spark):
    rows = sorted(tuple(r)[:7] for r in FL.parse_price_files(files(spark)).collect())
    assert rows == [
        ("AAA", "2017-03-02", None, "2", "0.5", " 1.4", None),
        ("AAA", "2017-03-03", "1", "2", "0.5", "1.5", "10"),
        ("BRK B", "2017-03-03", "4", "6", "3", "5", "100"),
    ]


def test_option_lines_unquote(spark):
    rows = {r["STRIKE"]: r for r in FL.parse_option_files(files(spark)).collect()}
    assert rows["5.00"]["IDENTIFIER"] == 'O "1", x'
    assert rows["6.00"]["EXPIRATION"] is None and rows["6.00"]["dir_ticker"] == "AAA"
    assert {r[0] for r in FL.refreshed_option_dirs(files(spark)).collect()} == {"AAA", "CCC"}


def _python_parse(body: str, required: list[str], fields: list[str]):
    lines = [l[:-1] if l.endswith("\r") else l for l in body.split("\n")]
    pos = next((i for i, l in enumerate(lines) if all(n in l.split(",") for n in required)), None)
    if pos is None:
        return []
    header = lines[pos].split(",")
    out = []
    for line in lines[pos + 1:]:
        if line == "":
            continue
        values = next(csv.reader(io.StringIO(line)))
        rec = dict(zip(header, values))
        out.append(tuple((rec.get(f) or None) for f in fields))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parsing_matches_python_csv(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such test table folder")
    df = tables.fetched_files(spark, folder)
    expected = []
    for r in df.collect():
        if r["kind"] == "price":
            for v in _python_parse(r["body"], FL.PRICE_HEADER, FL.PRICE_FIELDS):
                expected.append((r["path"].split("/")[0], *v))
    got = [tuple(r)[:7] for r in FL.parse_price_files(df).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_price_files_appended_once(spark, scratch):
    path = f"{scratch}/lines"
    assert current_bars.append_price_files(files(spark), path) == 2
    assert current_bars.append_price_files(files(spark), path) == 0
    assert spark.read.parquet(path).count() == 3


def test_files_are_stored_and_reported_once(spark, scratch):
    assert [ingest.ingest_price_files(files(spark), scratch) for _ in range(2)] == [2, 0]
    assert [ingest.ingest_option_files(files(spark), scratch) for _ in range(2)] == [1, 0]
    read = lambda name: spark.read.parquet(f"{scratch}/{name}")
    assert read("bar_lines").count() == 3 and read("option_lines").count() == 2
    assert sorted((r.file_id, r.status) for r in read("skipped_files").collect()) == [(3, "empty"), (4, "header_only")]
    assert {r.dir_ticker for r in read("refreshed_tickers").collect()} == {"AAA", "CCC"}


def test_no_price_files_give_no_lines(spark, scratch):
    assert ingest.ingest_price_files(files(spark).where("false"), scratch) == 0


def test_wide_price_file_parses_next_to_a_normal_one(spark):
    # Made-up file whose named columns stand after 40 others.
    extra = ",".join(f"X{i}" for i in range(40))
    wide = f"{extra},DATE,CLOSE\n{',' * 40}2017-03-03,7\n"
    rows = [(1, "AAA/price.csv", "price", T0, wide), (2, "BBB/price.csv", "price", T0, "DATE,CLOSE\n2017-03-03,8\n")]
    got = FL.parse_price_files(spark.createDataFrame(rows, schemas.FETCHED_FILES))
    assert sorted((r.ticker, r.DATE, r.CLOSE) for r in got.collect()) == [("AAA", "2017-03-03", "7"), ("BBB", "2017-03-03", "8")]


def test_dates_need_four_two_and_two_digits(spark):
    from closingbell.functions.dates import parse_day

    texts = ["2017-03-03", "+12024-01-01", "-2024-01-01", "2024-3-5", "2024-02-30", "2024-01-01\n", None]
    got = spark.createDataFrame([(x,) for x in texts], "d string").select(parse_day("d").isNotNull()).collect()
    assert [r[0] for r in got] == [True] + [False] * 6


def test_dates_are_read_without_a_format_pattern(spark, capsys):
    from closingbell.functions.dates import parse_day

    spark.createDataFrame([("2017-03-03",)], "d string").select(parse_day("d")).explain()
    plan = capsys.readouterr().out
    assert "as date" in plan and "gettimestamp" not in plan


def test_each_file_is_split_once(spark, scratch):
    files(spark).write.parquet(f"{scratch}/files")
    parsed = FL.parse_price_files(spark.read.parquet(f"{scratch}/files"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(body") == 1
    assert sorted((r.ticker, r.DATE) for r in parsed.collect()) == [
        ("AAA", "2017-03-02"), ("AAA", "2017-03-03"), ("BRK B", "2017-03-03")]
