-- uses: signal_steps
SELECT symbol, date, cross_type, direction, close, lag(date) OVER w AS previous_date,
    (bar_no - lag(bar_no) OVER w)::INT AS bars_since
FROM (SELECT *, unnest(['macd', 'sma']) AS cross_type, unnest([signal_macd, signal_sma_cross]) AS direction
    FROM signal_steps)
WHERE direction != 'neutral'
WINDOW w AS (PARTITION BY symbol, cross_type ORDER BY date)
