"""Shared pieces of the reference SQL that states what the jobs return.

The SQL runs on DuckDB over views named like the tables; tests compare each
job with it.  It is written independently of the DataFrame code (subqueries
and window ranks rather than aggregate-and-join), so the two cross-check.
"""

# A text is a valid day when it is exactly yyyy-MM-dd and names a real date.
VALID_DAY = "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"
PARSED_DAY = "CAST(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END AS DATE)"


def valid_day(c: str) -> str:
    return VALID_DAY.format(c=c)


def parsed_day(c: str) -> str:
    return PARSED_DAY.format(c=c)


# Lines with a valid DATE, bar values null-filled with '0'.
DATED_RAW = f"""dated AS (
  SELECT ticker, DATE, coalesce(OPEN, '0') AS OPEN, coalesce(HIGH, '0') AS HIGH,
         coalesce(LOW, '0') AS LOW, coalesce(CLOSE, '0') AS CLOSE, coalesce(VOLUME, '0') AS VOLUME,
         {parsed_day('DATE')} AS day
  FROM daily_bars WHERE {valid_day('DATE')})"""

# The latest load of each (ticker, DATE), then the same fill.
def current_bars_cte(source: str = "daily_bars") -> str:
    return f"""current_bars AS (
  SELECT ticker, DATE, OPEN, HIGH, LOW, CLOSE, VOLUME, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, DATE ORDER BY fetched_at DESC,
           OPEN ASC NULLS FIRST, HIGH ASC NULLS FIRST, LOW ASC NULLS FIRST,
           CLOSE ASC NULLS FIRST, VOLUME ASC NULLS FIRST) AS rn
    FROM {source} WHERE {valid_day('DATE')}) WHERE rn = 1)"""


def dated_current_cte(source: str = "daily_bars") -> str:
    return f"""{current_bars_cte(source)},
dated AS (
  SELECT ticker, DATE, coalesce(OPEN, '0') AS OPEN, coalesce(HIGH, '0') AS HIGH,
         coalesce(LOW, '0') AS LOW, coalesce(CLOSE, '0') AS CLOSE, coalesce(VOLUME, '0') AS VOLUME,
         {parsed_day('DATE')} AS day
  FROM current_bars)"""


CURRENT_BARS = current_bars_cte()
DATED_CURRENT = dated_current_cte()

# Per ticker anchors and previous periods that hold lines.
ANCHORS = """anchors AS (
  SELECT a.ticker, a.anchor_day,
         (SELECT max(year(x.day)) FROM dated x WHERE x.ticker = a.ticker AND year(x.day) < year(a.anchor_day)) AS prev_year,
         (SELECT max(year(x.day) * 100 + month(x.day)) FROM dated x
           WHERE x.ticker = a.ticker AND year(x.day) * 100 + month(x.day) < year(a.anchor_day) * 100 + month(a.anchor_day)) AS prev_month
  FROM (SELECT ticker, max(day) AS anchor_day FROM dated GROUP BY ticker) a)"""

SNAPSHOT_BRANCHES = """
  SELECT d.*, 'current_year' AS snapshot_type, 'CY' AS sfx FROM dated d JOIN anchors a USING (ticker)
   WHERE year(d.day) = year(a.anchor_day)
  UNION ALL
  SELECT d.*, 'prev_year', 'PY' FROM dated d JOIN anchors a USING (ticker) WHERE year(d.day) = a.prev_year
  UNION ALL
  SELECT d.*, 'current_month', 'CM' FROM dated d JOIN anchors a USING (ticker)
   WHERE year(d.day) = year(a.anchor_day) AND month(d.day) = month(a.anchor_day)
  UNION ALL
  SELECT d.*, 'prev_month', 'PM' FROM dated d JOIN anchors a USING (ticker)
   WHERE year(d.day) * 100 + month(d.day) = a.prev_month"""


def latest_branch(n: int) -> str:
    return f"""
  SELECT ticker, DATE, OPEN, HIGH, LOW, CLOSE, VOLUME, day, 'tmp' AS snapshot_type, 'tmp' AS sfx FROM (
    SELECT d.*, row_number() OVER (PARTITION BY ticker ORDER BY day DESC, OPEN, HIGH, LOW, CLOSE, VOLUME) AS rn
    FROM dated d) WHERE rn <= {n}"""


REPORT = """SELECT DATE AS asofDate, OPEN AS open, HIGH AS high, LOW AS low, CLOSE AS close,
       VOLUME AS trade_volume, snapshot_type, ticker, ticker || replace(DATE, '-', '') || sfx AS _id
FROM labelled"""


def snapshot_sql(dated_cte: str, labels: list[str] | None, latest: int | None) -> str:
    """Reference SQL of snapshots; ``labels`` filters the period branches."""
    parts = []
    if labels is None or labels:
        parts.append(SNAPSHOT_BRANCHES)
    if latest:
        parts.append(latest_branch(latest))
    body = "\n  UNION ALL\n".join(parts)
    where = ""
    if labels is not None and labels:
        where = " WHERE snapshot_type IN (" + ", ".join(f"'{l}'" for l in labels) + ")"
    if labels is not None and not labels:
        where = ""
    return (
        f"WITH {dated_cte},\n{ANCHORS},\nlabelled AS (SELECT * FROM ({body}) u{where})\n{REPORT}"
    )
