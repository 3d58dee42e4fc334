-- uses: valid gold
SELECT gold.* EXCLUDE (open, high, low, volume, vwap, source, ingested_at, transformed_at),
    coalesce(date >= refresh_point, false) AS refreshed
FROM gold LEFT JOIN (
    SELECT symbol, min(date) AS refresh_point FROM valid
    WHERE ingested_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY symbol) USING (symbol)
