SELECT * FROM bronze_bars WHERE date = '2026-03-13'
