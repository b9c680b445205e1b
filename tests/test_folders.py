import json
import os

from test_files import FILES, files

from closingbell import schemas
from closingbell.sources import files as FL
from closingbell.sources import folders


def write_downloads(home):
    for _, path, _, body in FILES:
        os.makedirs(os.path.join(home, os.path.dirname(path)), exist_ok=True)
        with open(os.path.join(home, path), "w", newline="") as fh:
            fh.write(body)
    # Not a known kind: never listed.
    with open(os.path.join(home, "AAA", "news.csv"), "w") as fh:
        fh.write("DATE,TITLE\n2017-03-03,made up\n")


def test_downloads_read_like_fetched_files(spark, scratch):
    write_downloads(scratch)
    disk = folders.read_downloads(spark, scratch)
    bodies = {r["path"]: (r["kind"], r["body"]) for r in disk.collect()}
    # The zero-byte file is skipped by the scan, like an absent one.
    expected = {p: (k, b) for _, p, k, b in FILES if b}
    assert bodies == expected
    ids = [r["file_id"] for r in disk.select("file_id").collect()]
    assert len(set(ids)) == len(ids)

    def lines(df):
        return sorted(tuple(r) for r in df.drop("file_id", "fetched_at").collect())

    assert lines(FL.parse_price_files(disk)) == lines(FL.parse_price_files(files(spark)))
    assert lines(FL.parse_option_files(disk)) == lines(FL.parse_option_files(files(spark)))


def test_downloads_of_one_kind_and_missing_home(spark, scratch):
    write_downloads(scratch)
    kinds = {r["kind"] for r in folders.read_downloads(spark, scratch, kinds=["options"]).collect()}
    assert kinds == {"options"}
    missing = folders.read_downloads(spark, os.path.join(scratch, "absent"))
    assert missing.count() == 0 and missing.schema == schemas.FETCHED_FILES


def test_csv_export_binds_by_name(spark, scratch):
    # Made-up inventory: reordered and extra columns, quotes, commas, accents.
    with open(os.path.join(scratch, "companies.csv"), "w", encoding="utf-8") as fh:
        fh.write('NAME,TICKER,EXTRA,CIK\n"Acme, ""Big"" Co",AAA,x,0000000001\n Zoë SA ,BBB,,0000000002\n')
    rows = [tuple(r) for r in folders.read_companies(spark, scratch).orderBy("TICKER").collect()]
    assert rows == [
        ("AAA", 'Acme, "Big" Co', None, "0000000001", None),
        ("BBB", " Zoë SA ", None, "0000000002", None),
    ]
    open(os.path.join(scratch, "list.csv"), "w").close()
    assert folders.read_ticker_list(spark, scratch).count() == 0
    assert folders.read_companies(spark, os.path.join(scratch, "absent")).count() == 0


def test_json_export_keeps_text(spark, scratch):
    path = os.path.join(scratch, "trades.json")
    # Made-up client trades: bare booleans and numbers, a missing field.
    with open(path, "w") as fh:
        fh.write(json.dumps({"_id": "a" * 24, "fullfilled": True, "book_value": 10.5, "ticker": "AAA"}) + "\n")
        fh.write('{"_id": "' + "b" * 24 + '", "ask_price": "7.25"}\n')
    rows = {r["_id"]: r for r in folders.read_trade_export(spark, path).collect()}
    assert rows["a" * 24]["fullfilled"] == "true"
    assert rows["a" * 24]["book_value"] == "10.5"
    assert rows["b" * 24]["ask_price"] == "7.25" and rows["b" * 24]["ticker"] is None
    assert folders.read_holdings(spark, os.path.join(scratch, "absent.json")).count() == 0


def test_daily_run_from_downloads(spark, scratch):
    from closingbell.plans import daily, options

    home = os.path.join(scratch, "home")
    write_downloads(home)
    # Made-up inventory, ticker list and client exports.
    with open(os.path.join(home, "companies.csv"), "w") as fh:
        fh.write("TICKER,NAME,LEI,CIK,LATEST_FILING_DATE\nAAA,Alpha Co,,0000000001,2017-01-01\n")
    with open(os.path.join(home, "list.csv"), "w") as fh:
        fh.write("name,supported\nAAA,true\nBRK B,false\n0700,true\nZZZ,true\n")
    with open(os.path.join(home, "holdings.json"), "w") as fh:
        fh.write('{"asofdate": "2017-03-03", "ticker": "AAA", "client": "C000000001", "volume": "5"}\n')
    with open(os.path.join(home, "trades.json"), "w") as fh:
        fh.write('{"_id": "' + "c" * 24 + '", "client_id": "C000000001", "ticker": "AAA", "trans_type": "buy",'
                 ' "fullfilled": "true", "book_value": "1.4", "ask_price": "1.4", "trans_date": "2017-03-03"}\n')
    store = os.path.join(scratch, "store")
    inputs = daily.download_inputs(spark, home)
    report = daily.daily_run(
        spark, inputs, store, update_inventory=True, update_options=True, update_trades=True, as_of="2017-03-03"
    )
    assert report.jobs == ["prices", "inventory", "options", "trades"]
    stored = daily.read_prices(spark, store)
    assert {r["ticker"] for r in stored.select("ticker").distinct().collect()} == {"AAA", "BRK B"}
    # AAA: two days in March 2017 -> current_year, current_month and latest.
    kinds = sorted(r["snapshot_type"] for r in stored.where("ticker = 'AAA'").collect())
    assert kinds == ["current_month"] * 2 + ["current_year"] * 2 + ["tmp"] * 2
    skipped = {r[0] for r in spark.read.parquet(f"{store}/skipped").collect()}
    assert skipped == {"0700", "ZZZ"}
    contracts = options.read_contracts(spark, f"{store}/option_contracts").collect()
    # Only the contract with a readable expiry on or after the run day lives.
    assert [(r["ticker"], r["company_name"], r["isExpired"]) for r in contracts] == [("AAA", "Alpha Co", "effective")]
    rated = spark.read.parquet(f"{store}/trade_ratings").collect()
    assert len(rated) == 1 and rated[0]["CLOSE"] == "1.5"
    # A later run for another ticker, without a company export, clears neither table.
    os.remove(os.path.join(home, "companies.csv"))
    again = daily.daily_run(spark, daily.download_inputs(spark, home), store, "BRK B", update_inventory=True, update_trades=True)
    assert again.skipped_jobs == ["inventory"]
    assert spark.read.parquet(f"{store}/inventory").count() == 1
    assert spark.read.parquet(f"{store}/trade_ratings").count() == 1


def test_header_only_options_file_clears_stored_contracts(spark, scratch):
    from closingbell.plans import daily, options

    home = os.path.join(scratch, "home")
    os.makedirs(os.path.join(home, "CCC"))
    # Made-up download: one live contract for CCC.
    with open(os.path.join(home, "CCC", "options.csv"), "w") as fh:
        fh.write("IDENTIFIER,TICKER,EXPIRATION,STRIKE,TYPE\nCCC170616C00005000,CCC,2017-06-16,5.00,call\n")
    for name, text in [("companies.csv", "TICKER,NAME\nCCC,Gamma Co\n"), ("list.csv", "name,supported\n")]:
        with open(os.path.join(home, name), "w") as fh:
            fh.write(text)
    store = os.path.join(scratch, "store")
    path = f"{store}/option_contracts"

    def run():
        inputs = daily.download_inputs(spark, home)
        daily.daily_run(spark, inputs, store, update_options=True, as_of="2017-03-03")

    run()
    assert [r["identifier"] for r in options.read_contracts(spark, path).collect()] == ["CCC170616C00005000"]
    # The next download of CCC holds only its header: its contracts are cleared.
    with open(os.path.join(home, "CCC", "options.csv"), "w") as fh:
        fh.write("COUNT: 0,PAGE: 1\nIDENTIFIER,TICKER,EXPIRATION,STRIKE,TYPE\n")
    run()
    assert options.read_contracts(spark, path).count() == 0
