SELECT * FROM bronze_bars
UNION ALL
SELECT * EXCLUDE (batch_id), TIMESTAMPTZ '2026-03-14 21:30:00+00'
FROM incoming_bars ANTI JOIN bronze_bars USING (symbol, date)
WHERE symbol IS NOT NULL AND date IS NOT NULL AND source IS NOT NULL
