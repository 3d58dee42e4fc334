-- uses: daily_bars
SELECT * EXCLUDE (request_id, fetched_at),
    if(date = '2026-03-13', TIMESTAMPTZ '2026-03-14 21:30:00+00', TIMESTAMPTZ '2026-03-12 21:30:00+00') AS ingested_at
FROM daily_bars ANTI JOIN bronze_bars USING (symbol, date)
WHERE date IN ('2026-03-13', '2026-03-11')
