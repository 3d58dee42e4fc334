-- uses: recent_signals
SELECT symbol, date, unnest(['RSI', 'MACD Cross', 'Bollinger', 'SMA Cross']) AS component,
    upper(unnest([signal_rsi, signal_macd, signal_bb, signal_sma_cross])) AS vote
FROM recent_signals
WHERE age = 1
