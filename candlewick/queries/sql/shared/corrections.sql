-- uses: range_bars
WITH offers AS (
    FROM range_bars SEMI JOIN bronze_bars USING (symbol, date)
    WHERE close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, request_id DESC, element_no DESC) = 1
), winners AS (
    FROM bronze_bars WHERE close > 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY ingested_at DESC, open DESC, high DESC, low DESC, close DESC) = 1
)
SELECT * EXCLUDE (request_id, element_no, fetched_at), TIMESTAMPTZ '2026-03-14 21:30:00+00' AS ingested_at
FROM offers ANTI JOIN winners USING (symbol, date, close)
