-- uses: silver
SELECT symbol, max(date) AS last_date, ((SELECT max(date) FROM silver) - max(date))::INT AS days_behind
FROM watchlist LEFT JOIN silver USING (symbol)
GROUP BY symbol
HAVING max(date) IS NULL OR max(date) < (SELECT max(date) FROM silver)
