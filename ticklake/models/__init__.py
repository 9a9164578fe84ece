"""Statistical models fitted to ticks and candles."""
