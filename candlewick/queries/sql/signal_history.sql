-- uses: recent_signals
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY age DESC))::INT AS row_no, date::VARCHAR AS date, close,
    signal_rsi AS rsi, signal_macd AS macd, signal_bb AS bollinger, signal_sma_cross AS sma_cross,
    bullish_count AS bullish,
    bearish_count AS bearish, composite_signal AS composite, printf('%+.2f', signal_strength) AS strength
FROM recent_signals
WHERE age <= 10
