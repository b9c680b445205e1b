import datetime as dt

from pyspark.sql import functions as F

from builders import LOADED
from closingbell import schemas
from closingbell.operators import inventory as I
from closingbell.operators import options as O
from closingbell.plans import options as option_jobs


def companies(spark):
    # Made-up companies; the name holds a comma and doubled quotes.
    rows = [
        ("AAA", 'Alpha "A" Holdings, Inc.', "LEI0001", "0000000011", "2017-02-01"),
        ("BBB", "Beta Corp", None, "0000000022", None),
        ("ZZZ", "Zeta Ltd", "LEI0003", "0000000033", "2016-11-15"),
        (None, "Unlisted Co", None, None, None),
    ]
    return spark.createDataFrame(rows, schemas.COMPANIES)


def ticker_list(spark):
    rows = [("AAA", "true"), ("BBB", "false"), ("CCC", "true"), ("DDD", "true"), ("EEE", "true"), ("aaa", "TRUE"), ("BBB", None)]
    return spark.createDataFrame(rows, schemas.TICKER_LIST)


def bars(spark):
    rows = [(t, "2017-03-03", "1", "1", "1", "1", "1", LOADED) for t in ["AAA", "BBB", "CCC", "ZZZ"]]
    return spark.createDataFrame(rows, schemas.DAILY_BARS)


def test_inventory_clean_and_ids(spark):
    inv = I.inventory_with_ids(companies(spark)).orderBy("_id").collect()
    assert [r["_id"] for r in inv] == [0, 1, 2, 3]
    assert inv[0]["ticker"] == "AAA" and inv[0]["company_name"] == 'Alpha "A" Holdings, Inc.'
    assert inv[1]["legal_entity_identifier"] == "N/A" and inv[1]["central_index_key"] == "0000000022"
    assert [r["ticker"] for r in inv] == ["AAA", "BBB", "N/A", "ZZZ"]


def test_row_numbers_span_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).cast("string").alias("k"), F.col("id")).repartition(7)
    from closingbell.operators.numbering import number_rows

    out = number_rows(df, ["k", "id"], name="n").collect()
    assert sorted(r["n"] for r in out) == list(range(5000))
    ordered = sorted(out, key=lambda r: (r["k"], r["id"]))
    assert [r["n"] for r in ordered] == list(range(5000))
    grouped = number_rows(df.withColumn("g", F.col("id") % 3), ["id"], group_cols=["g"], name="n").collect()
    for g in range(3):
        ids = sorted((r["id"], r["n"]) for r in grouped if r["g"] == g)
        assert [n for _, n in ids] == list(range(len(ids)))


def test_supported_flag_join(spark):
    rows = I.inventory_supported(companies(spark), ticker_list(spark)).collect()
    got = sorted((r["ticker"], r["supported"] or "") for r in rows)
    assert got == [("AAA", "true"), ("BBB", ""), ("BBB", "false"), ("N/A", ""), ("ZZZ", "")]


def test_universe_with_and_without_prices(spark):
    with_prices = {r[0] for r in I.tickers_with_prices(ticker_list(spark), bars(spark)).collect()}
    skipped = {r[0] for r in I.tickers_skipped(ticker_list(spark), bars(spark)).collect()}
    assert with_prices == {"AAA", "BBB", "CCC"}
    assert skipped == {"DDD", "EEE", "aaa"}
    assert I.ticker_universe(ticker_list(spark)).count() == 6


def listings(spark):
    rows = [
        ("O1", "AAA", "2017-03-02", "95.00", "call", "AAA"),
        ("O2", "AAA", "2017-03-03", "100.00", "call", "AAA"),
        ("O3", "AAA", "2017-03-04", "105.00", "put", "AAA"),
        ("O4", "AAA", "2018-01-19", "110.00", "CALL", "AAA"),
        ("O5", "CCC", "2017-06-16", "5.00", "put", "CCC"),
        ("O6", "CCC", "2017-02-30", "5.00", "put", "CCC"),
    ]
    return spark.createDataFrame([(*r, LOADED) for r in rows], schemas.OPTION_LISTINGS)


def test_live_contracts_numbering_and_types(spark):
    live = O.live_contracts(listings(spark), companies(spark), "2017-03-03")
    got = {r["identifier"]: r for r in live.collect()}
    assert {k: v["_id"] for k, v in got.items()} == {"O2": "AAA_1", "O3": "AAA_2", "O4": "AAA_3", "O5": "CCC_0"}
    assert got["O5"]["company_name"] is None
    assert all(v["isExpired"] == "effective" for v in got.values())
    assert [r["identifier"] for r in O.contracts_of_type(live, "call").collect()] == ["O2"]
    assert sorted(r["identifier"] for r in O.contracts_of_type(live, "put").collect()) == ["O3", "O5"]


def test_expiry_status(spark):
    status = {r["identifier"]: r["isExpired"] for r in O.option_expiry_status(listings(spark), dt.date(2017, 3, 3)).collect()}
    assert status == {"O1": "2017-03-02", "O2": "effective", "O3": "effective", "O4": "effective", "O5": "effective", "O6": None}


def test_stored_contracts_rerun_clears_directory(spark, scratch):
    path = f"{scratch}/contracts"
    option_jobs.store_contracts(listings(spark), companies(spark), path, "2017-03-03")
    assert option_jobs.read_contracts(spark, path).count() == 4
    cleared = option_jobs.store_contracts(listings(spark), companies(spark), path, "2017-07-01")
    stored = option_jobs.read_contracts(spark, path).collect()
    assert [r["identifier"] for r in stored] == ["O4"]
    assert cleared == ["CCC"]


def test_json_documents_omit_nulls(spark):
    import json

    live = O.live_contracts(listings(spark), companies(spark), "2017-03-03")
    docs = {r["_id"]: json.loads(r["document"]) for r in O.json_documents(live).collect()}
    assert "company_name" not in docs["CCC_0"]
    assert docs["AAA_1"]["company_name"] == 'Alpha "A" Holdings, Inc.'
    assert list(docs["AAA_1"]) == schemas.CONTRACT_COLUMNS
