"""Market analytics over ticks and candles."""
