-- uses: corrections
-- A mark in front of the symbol keeps the two builds apart.
SELECT * REPLACE ('1' || symbol AS symbol) FROM bronze_bars
UNION ALL
SELECT * REPLACE ('2' || symbol AS symbol) FROM (FROM bronze_bars UNION ALL FROM corrections)
