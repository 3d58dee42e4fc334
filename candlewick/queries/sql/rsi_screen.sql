-- uses: runs
SELECT symbol, date, close, rsi_14, signal_rsi,
    (count(*) OVER (PARTITION BY symbol, signal_rsi, rsi_run))::INT AS bars_in_state
FROM runs
QUALIFY date = max(date) OVER (PARTITION BY symbol)
