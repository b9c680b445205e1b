"""Document ids of stored rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot labels and the suffix each adds to a snapshot id; any other label
# is appended to the id as it is.
SNAPSHOT_SUFFIX = {
    "current_year": "CY",
    "prev_year": "PY",
    "current_month": "CM",
    "prev_month": "PM",
}
LATEST_LABEL = "tmp"
SNAPSHOT_LABELS = ["current_year", "prev_year", "current_month", "prev_month", LATEST_LABEL]


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_suffix(label: str | Column) -> Column:
    lab = _c(label)
    expr = F.when(lab == SNAPSHOT_LABELS[0], F.lit(SNAPSHOT_SUFFIX[SNAPSHOT_LABELS[0]]))
    for name in SNAPSHOT_LABELS[1:4]:
        expr = expr.when(lab == name, F.lit(SNAPSHOT_SUFFIX[name]))
    return expr.otherwise(lab)


def snapshot_id(ticker: str | Column, date: str | Column, label: str | Column) -> Column:
    """Ticker, the date without dashes, then the label's suffix: ``AAA20170301CY``."""
    return F.concat(_c(ticker), F.translate(_c(date), "-", ""), snapshot_suffix(label))


def option_id(ticker: str | Column, number: str | Column) -> Column:
    """``<ticker>_<n>``, e.g. ``AAA_3``."""
    return F.concat(_c(ticker), F.lit("_"), _c(number).cast("string"))
