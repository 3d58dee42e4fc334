-- uses: range_bars compacted
SELECT * FROM compacted WHERE EXISTS (FROM range_bars)
UNION ALL
SELECT * FROM bronze_bars WHERE NOT EXISTS (FROM range_bars)
UNION ALL
SELECT * EXCLUDE (request_id, element_no, fetched_at), TIMESTAMPTZ '2026-03-14 21:30:00+00'
FROM range_bars ANTI JOIN bronze_bars USING (symbol, date)
