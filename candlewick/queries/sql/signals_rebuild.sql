-- uses: signals missing_symbols
SELECT * FROM signals WHERE NOT EXISTS (FROM missing_symbols)
