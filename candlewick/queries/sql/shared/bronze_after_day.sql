-- uses: daily_bars
SELECT * FROM bronze_bars
UNION ALL
SELECT * EXCLUDE (request_id, fetched_at), TIMESTAMPTZ '2026-03-14 21:30:00+00'
FROM daily_bars ANTI JOIN bronze_bars USING (symbol, date)
WHERE date = '2026-03-13'
