"""DataFrame -> DataFrame operators over all tickers at once."""
