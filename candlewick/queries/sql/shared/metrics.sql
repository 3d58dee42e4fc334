-- uses: recent_signals
SELECT symbol, date, close, close - previous AS close_change, 100 * (close - previous) / previous AS change_pct,
    rsi_14, sma_20, sma_50, macd_line
FROM recent_signals
WHERE age = 1
