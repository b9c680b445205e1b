"""Command line for the daily job (``python -m closingbell`` or ``spark-submit``).

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/closingbell \\
        --py-files closingbell.zip closingbell/__main__.py daily \\
        --data s3://bucket/marketdata --store hdfs:///shared/store \\
        [--ticker XQZ] [--inventory] [--options] [--trades] [--as-of 2026-12-31] [--downloads]

``--data`` is a folder of loaded tables, or with ``--downloads`` a download
folder (``<ticker>/price.csv``, ``<ticker>/options.csv``, ``companies.csv``,
``list.csv``, ``holdings.json``, ``trades.json``).  The session must name a
shared folder in ``spark.checkpoint.dir``; the command never invents one.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from closingbell.plans import daily
from closingbell.session import apply_recommended_conf, shared_dir


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="closingbell")
    jobs = top.add_subparsers(dest="job", required=True)
    run = jobs.add_parser("daily", help="refresh stored price snapshots, other tables by flag")
    run.add_argument("--data", required=True, help="folder of loaded tables, or a download folder")
    run.add_argument("--store", required=True, help="folder of the stored tables")
    run.add_argument("--downloads", action="store_true", help="--data is a download folder")
    run.add_argument("--clients", help="folder of the client JSON exports (default: --data)")
    run.add_argument("--ticker", help="refresh only this ticker, listed or not")
    run.add_argument("--inventory", action="store_true", help="also replace the stored inventory")
    run.add_argument("--options", action="store_true", help="also refresh the stored option contracts")
    run.add_argument("--trades", action="store_true", help="also replace the stored trade ratings")
    run.add_argument("--as-of", help="day contracts must not have expired by (default: today)")
    return top


def main(argv: Sequence[str] | None = None) -> dict:
    """Run the command; returns (and prints as JSON) what the run did."""
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"closingbell-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    shared_dir(spark)
    inputs = daily.download_inputs(spark, args.data, args.clients) if args.downloads else args.data
    report = daily.daily_run(
        spark,
        inputs,
        args.store,
        ticker=args.ticker,
        update_inventory=args.inventory,
        update_options=args.options,
        update_trades=args.trades,
        as_of=args.as_of,
    )
    summary = {
        "jobs": report.jobs,
        "quarantined_lines": report.quarantined_lines,
        "cleared_tickers": report.cleared_tickers,
    }
    print(json.dumps(summary))
    return summary
