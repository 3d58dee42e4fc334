-- uses: gold missing_symbols
SELECT * FROM gold
WHERE NOT EXISTS (FROM missing_symbols) AND NOT EXISTS (FROM gold WHERE sma_20 NOT BETWEEN 0.01 AND 1e6)
