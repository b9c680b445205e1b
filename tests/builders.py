"""Small hand-built inputs for the tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from closingbell import schemas

LOADED = dt.datetime(2017, 3, 4, 12, 0, 0)

AAA_PRICES = """DATE,OPEN,HIGH,LOW,CLOSE,VOLUME
2017-03-03,99.00,101.00,98.50,100.00,1200
2017-03-02,98.00,99.50,0,0,1100
2017-03-01,,98.00,96.00,97.50,
2017-01-31,95.00,96.00,94.00,95.50,900
2017-01-30,94.00,95.50,93.00,95.00,800
2017-01-03,90.00,92.00,89.00,91.00,700
2015-12-31,80.00,81.00,79.00,80.50,600
2015-12-30,79.00,80.50,78.00,80.00,500
2015-06-01,75.00,76.00,74.00,75.50,400
2015-01-02,70.00,71.00,69.00,70.50,300
2014-12-31,69.00,70.50,68.00,70.00,200
2014-12-30,68.00,69.50,67.00,69.00,100
"""

BBB_PRICES = """DATE,OPEN,HIGH,LOW,CLOSE,VOLUME
2017-01-03,20.00,21.00,19.00,20.50,30
2016-12-30,19.00,20.50,18.00,20.00,20
2016-11-30,18.00,19.50,17.00,19.00,10
"""

CCC_PRICES = """DATE,OPEN,HIGH,LOW,CLOSE,VOLUME
2017-03-03,5.00,5.50,4.50,5.25,1
"""


def csv_rows(text: str) -> list[dict[str, str | None]]:
    lines = text.strip().split("\n")
    header = lines[0].split(",")
    out = []
    for line in lines[1:]:
        values = line.split(",")
        out.append({h: (v if v != "" else None) for h, v in zip(header, values)})
    return out


def bars_frame(spark, files: dict[str, str], loaded: dt.datetime = LOADED):
    rows = []
    for ticker, text in files.items():
        for r in csv_rows(text):
            rows.append((ticker, r["DATE"], r["OPEN"], r["HIGH"], r["LOW"], r["CLOSE"], r["VOLUME"], loaded))
    return spark.createDataFrame(rows, schemas.DAILY_BARS)


def fixture_bars(spark):
    return bars_frame(spark, {"AAA": AAA_PRICES, "BBB": BBB_PRICES, "CCC": CCC_PRICES})
