-- uses: bronze_after_incoming
SELECT * FROM bronze_after_incoming
