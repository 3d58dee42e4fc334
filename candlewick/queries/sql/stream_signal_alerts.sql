-- uses: signals
SELECT symbol, date, close, signal_rsi, signal_macd, signal_bb, signal_sma_cross, composite_signal, signal_strength
FROM signals
WHERE composite_signal IN ('strong_buy', 'strong_sell')
