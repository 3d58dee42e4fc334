-- uses: daily_calls
SELECT date AS run_date, count(*) AS responses, count(*) FILTER (outcome = 'bar') AS fetched,
    count(DISTINCT w.symbol) FILTER (outcome = 'bar') AS symbols_fetched,
    (SELECT count(*) FROM watchlist) - symbols_fetched AS symbols_skipped
FROM daily_calls c LEFT JOIN watchlist w ON w.symbol = c.symbol
GROUP BY date
