-- uses: daily_bars
SELECT * EXCLUDE (request_id, fetched_at), fetched_at AS ingested_at
FROM daily_bars ANTI JOIN bronze_bars USING (symbol, date)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at, request_id) = 1
