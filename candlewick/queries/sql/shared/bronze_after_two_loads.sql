-- uses: two_loads
SELECT * FROM bronze_bars UNION ALL SELECT * FROM two_loads
