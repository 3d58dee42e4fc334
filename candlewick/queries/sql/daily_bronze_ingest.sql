-- uses: bronze_after_day
SELECT * FROM bronze_after_day WHERE date = '2026-03-13'
