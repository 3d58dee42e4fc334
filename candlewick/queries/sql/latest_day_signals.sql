-- uses: signals
SELECT symbol, date, close, rsi_14, composite_signal, signal_strength, signal_rsi, signal_macd, signal_bb,
    signal_sma_cross
FROM signals
WHERE date = (SELECT max(date) FROM signals)
