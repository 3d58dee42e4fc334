-- uses: signals
SELECT symbol, (row_number() OVER w)::INT AS row_no, date, open, high, low, g.close, volume,
    g.close - lag(g.close, 1, g.close) OVER w AS close_change,
    100 * (g.close / lag(g.close, 1, g.close) OVER w - 1) AS change_pct,
    g.sma_20, g.sma_50, g.rsi_14, g.macd_line, macd_signal, macd_histogram, g.bb_upper, bb_middle, g.bb_lower,
    signal_rsi, signal_macd, signal_bb, signal_sma_cross, bullish_count, bearish_count, composite_signal, signal_strength
FROM gold g JOIN signals USING (symbol, date)
WHERE symbol = 'OMNIDX' AND date BETWEEN DATE '2025-09-15' AND DATE '2026-03-14'
WINDOW w AS (ORDER BY date)
