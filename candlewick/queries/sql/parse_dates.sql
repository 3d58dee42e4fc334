SELECT * REPLACE (
    if(regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001', try_cast(date AS DATE), NULL) AS date)
FROM bronze_bars
