-- uses: daily_calls
SELECT date AS run_date, count(*) AS responses, count(*) FILTER (c.outcome = 'bar') AS fetched,
    count(*) FILTER (c.outcome = 'bar' AND known IS NULL) AS inserted,
    CASE WHEN fetched = 0 THEN 'no_data' WHEN inserted = 0 THEN 'unchanged' ELSE 'loaded' END AS outcome
FROM daily_calls c LEFT JOIN (SELECT DISTINCT symbol, date, true AS known FROM bronze_bars) USING (symbol, date)
GROUP BY date
