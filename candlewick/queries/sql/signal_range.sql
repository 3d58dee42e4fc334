-- uses: ranges signals
SELECT view_id, (row_number() OVER (PARTITION BY view_id ORDER BY date))::INT AS row_no, date, close, rsi_14,
    signal_rsi,
    signal_macd, signal_bb, signal_sma_cross, bullish_count, bearish_count, composite_signal, signal_strength
FROM ranges JOIN signals USING (symbol)
WHERE date BETWEEN start_date AND end_date
