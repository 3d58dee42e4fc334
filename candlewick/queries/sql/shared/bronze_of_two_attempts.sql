-- uses: bronze_after_incoming
-- A mark in front of the symbol keeps the two attempts apart.
SELECT * REPLACE ('1' || symbol AS symbol) FROM bronze_bars
UNION ALL
SELECT * REPLACE ('2' || symbol AS symbol) FROM bronze_after_incoming
