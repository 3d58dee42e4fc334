-- uses: steps
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM (SELECT symbol, date, date + unnest(range(1, next_date - date))::INT AS day
    FROM steps SEMI JOIN watchlist USING (symbol))
WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM market_holidays)
GROUP BY symbol, date
