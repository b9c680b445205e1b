"""closingbell: end-of-day market data consolidation on Spark.

Daily price bars, option listings, a company inventory, a ticker list and
client exports go in; per-ticker price snapshots, a cleaned inventory, live
option contracts and rated client trades come out.  Every step is a
DataFrame transformation over all tickers at once, so Spark decides how to
scan, shuffle and write.
"""

__version__ = "0.1.0"
