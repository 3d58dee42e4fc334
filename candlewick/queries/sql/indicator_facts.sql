-- uses: gold
SELECT * EXCLUDE (open, high, low, close, volume, vwap, source, ingested_at, transformed_at) FROM gold
