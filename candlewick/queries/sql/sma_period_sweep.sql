-- uses: holdings
SELECT symbol, short_period, long_period, (count(*) FILTER (held))::INT AS bars_held,
    (count(*) FILTER (held AND NOT held_before))::INT AS entries, 100 * (product(growth) - 1) AS return_pct
FROM (SELECT *, lag(held, 1, false) OVER (PARTITION BY symbol, short_period, long_period ORDER BY date) AS held_before
    FROM holdings)
GROUP BY symbol, short_period, long_period
