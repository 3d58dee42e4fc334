-- uses: valid
SELECT *, TIMESTAMPTZ '2026-03-14 21:30:00+00' AS transformed_at
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY ingested_at DESC, open DESC, high DESC, low DESC, close DESC, volume DESC, vwap DESC, source DESC) = 1
