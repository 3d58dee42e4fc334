-- uses: runs
SELECT symbol, min(date) AS start_date, max(date) AS end_date, signal_bb AS direction, count(*)::INT AS bar_count,
    max(100 * abs(close - if(signal_bb = 'bullish', bb_lower, bb_upper)) / close) AS max_excess_pct
FROM runs
WHERE signal_bb != 'neutral'
GROUP BY symbol, signal_bb, band_run
