-- uses: silver missing_symbols
SELECT count(*) > 0 AND min(close) >= 0.01 AND max(close) <= 1e6 AND NOT EXISTS (FROM missing_symbols) AS passed
FROM silver
