-- uses: bronze_after_backfill
SELECT * FROM bronze_after_backfill
