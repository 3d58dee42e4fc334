-- uses: ranges silver
WITH empty AS (
    SELECT symbol, start_date, (SELECT max(date) FROM silver s WHERE s.symbol = r.symbol) AS last_date
    FROM ranges r
    WHERE NOT EXISTS (FROM silver s WHERE s.symbol = r.symbol AND date BETWEEN start_date AND end_date)
)
SELECT symbol,
    CASE WHEN start_date IS NULL THEN 'unknown_preset' WHEN last_date IS NULL THEN 'unknown_symbol'
         ELSE 'no_bars_in_range' END AS reason,
    count(*) AS views, last_date
FROM empty
GROUP BY ALL
