"""Every job with reference SQL, compared with DuckDB over the same tables."""

import os

import pytest

import oracle
from closingbell.plans import current_bars, files, inventory, options, price_store, prices, trade_store, trade_versions, trades, valuation

MODULES = [prices, inventory, options, trades, files, price_store, trade_store, current_bars, valuation, trade_versions]
SLOW = {"daily_replay_snapshots", "snapshot_incremental_refresh", "bars_latest_fetch", "trade_rating_incremental",
        "option_contract_rerun", "sink_replace_ticker"}


def _cases():
    out = []
    for mod in MODULES:
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append((mod.__name__.rsplit(".", 1)[1], fn.__name__, fn, value))
    return out


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[f"{m}.{n}" for m, n, _, _ in CASES])
def test_matches_reference_sql(spark, data_root, scale, case):
    _, name, fn, sql = case
    if scale == "odd" and name in SLOW:
        pytest.skip("covered at sf0.001")
    folder = os.path.join(data_root, scale)
    con = oracle.duck(folder)
    assert oracle.compare(fn(spark, folder), con, sql) is None
