-- uses: silver
WITH spans AS (
    SELECT w.symbol, coalesce(min(date), DATE '2025-12-01') AS first_day
    FROM watchlist w LEFT JOIN silver s ON s.symbol = w.symbol AND date <= DATE '2026-03-13'
    GROUP BY w.symbol
), calendar AS (
    SELECT symbol, first_day + unnest(generate_series(DATE '2026-03-13' - first_day))::INT AS date FROM spans
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS missing_days
FROM calendar ANTI JOIN silver USING (symbol, date)
WHERE isodow(date) <= 5 AND date NOT IN (SELECT holiday_date FROM market_holidays)
GROUP BY symbol, (DATE '2026-03-13' - date) // 700
