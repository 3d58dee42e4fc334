-- A mark in front of the symbol keeps the two builds apart.
SELECT * REPLACE ('1' || symbol AS symbol) FROM bronze_bars WHERE ingested_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
UNION ALL
SELECT * REPLACE ('2' || symbol AS symbol) FROM bronze_bars
