-- uses: silver=weeks gold
SELECT symbol, date AS week_start, bar_count, open, high, low, close, volume, sma_20, ema_12, rsi_14, macd_line
    FROM gold
