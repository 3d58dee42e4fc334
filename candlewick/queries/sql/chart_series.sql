-- uses: ranges gold
SELECT view_id, date, open, high, low, close, volume, sma_20, sma_50, rsi_14, macd_line, macd_signal, macd_histogram,
    bb_upper, bb_middle, bb_lower, macd_histogram < -1e-9 * close AS histogram_negative
FROM ranges JOIN gold USING (symbol)
WHERE date BETWEEN start_date AND end_date
