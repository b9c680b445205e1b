import os

import pytest

from closingbell import cli
from closingbell.plans import daily


def test_daily_command_refreshes_one_ticker_with_flags(spark, data_root, scratch):
    store = os.path.join(scratch, "store")
    summary = cli.main([
        "daily", "--data", os.path.join(data_root, "sf0.001"), "--store", store,
        "--ticker", "XQZ", "--options", "--trades", "--as-of", "2026-12-31",
    ])
    assert summary["jobs"] == ["prices", "options", "trades"]
    assert {r[0] for r in daily.read_prices(spark, store).select("ticker").distinct().collect()} == {"XQZ"}
    assert os.path.isdir(os.path.join(store, "option_contracts"))
    assert os.path.isdir(os.path.join(store, "trade_ratings"))


def test_daily_command_needs_data_and_store():
    with pytest.raises(SystemExit):
        cli.parser().parse_args(["daily", "--data", "x"])


def test_daily_command_from_a_download_folder(spark, scratch):
    home = os.path.join(scratch, "home")
    os.makedirs(os.path.join(home, "AAA"))
    # Made-up download: a preamble line, two bars, and a list with an unpriced name.
    with open(os.path.join(home, "AAA", "price.csv"), "w") as fh:
        fh.write("COUNT: 2\nDATE,OPEN,HIGH,LOW,CLOSE,VOLUME\n2017-03-03,1,2,0.5,1.5,10\n2017-03-02,1,2,0.5,1.4,12\n")
    with open(os.path.join(home, "list.csv"), "w") as fh:
        fh.write("name,supported\nAAA,true\nZZZ,true\n")
    store = os.path.join(scratch, "store")
    assert cli.main(["daily", "--downloads", "--data", home, "--store", store])["jobs"] == ["prices"]
    kinds = sorted(r["snapshot_type"] for r in daily.read_prices(spark, store).collect())
    assert kinds == ["current_month"] * 2 + ["current_year"] * 2 + ["tmp"] * 2
    assert [r[0] for r in spark.read.parquet(os.path.join(store, "skipped")).collect()] == ["ZZZ"]
