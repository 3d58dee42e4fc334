-- uses: signal_steps
SELECT *,
    bar_no - row_number() OVER (PARTITION BY symbol, signal_rsi ORDER BY date) AS rsi_run,
    bar_no - row_number() OVER (PARTITION BY symbol, signal_bb ORDER BY date) AS band_run,
    bar_no - row_number() OVER (PARTITION BY symbol, composite_signal ORDER BY date) AS composite_run
FROM signal_steps
