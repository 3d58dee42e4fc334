-- uses: gold
SELECT row_number() OVER (ORDER BY symbol, date) AS row_no,
    symbol, date, close, sma_20, ema_12, rsi_14, macd_line, bb_upper, bb_lower
FROM gold
