-- uses: gold
SELECT symbol, date, count(*) OVER (PARTITION BY symbol) AS bar_count, close, sma_20, sma_50, ema_12, ema_26, rsi_14,
    macd_line, macd_signal, macd_histogram, bb_upper, bb_middle, bb_lower
FROM gold
QUALIFY date = max(date) OVER (PARTITION BY symbol)
