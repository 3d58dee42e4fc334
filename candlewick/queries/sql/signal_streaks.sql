-- uses: runs
SELECT symbol, min(date) AS start_date, max(date) AS end_date, composite_signal,
    lag(composite_signal) OVER (PARTITION BY symbol ORDER BY min(date)) AS previous_signal, count(*)::INT AS bar_count,
    arg_min(close, date) AS start_close, arg_max(close, date) AS end_close
FROM runs
GROUP BY symbol, composite_signal, composite_run
