-- uses: daily_calls daily_bars
WITH expected AS (SELECT symbol, unnest((SELECT list(DISTINCT date) FROM daily_bars)) AS date FROM watchlist)
SELECT date AS run_date, symbol, count(request_id) AS attempts,
    coalesce(last(outcome ORDER BY fetched_at, request_id), 'not_requested') AS reason
FROM expected ANTI JOIN daily_bars USING (symbol, date) LEFT JOIN daily_calls USING (symbol, date)
GROUP BY date, symbol
