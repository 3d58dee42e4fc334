-- uses: bronze
SELECT *,
    CASE WHEN symbol IS NULL THEN 'null_symbol'
         WHEN try_cast(date AS DATE) IS NULL OR NOT regexp_full_match(date, '\d{4}-\d\d-\d\d') OR date < '0001'
             THEN 'bad_date'
         WHEN close IS NULL OR close <= 0 THEN 'bad_close' END AS fault
FROM bronze
