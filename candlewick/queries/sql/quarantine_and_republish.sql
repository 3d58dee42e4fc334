-- uses: bronze=bronze_after_incoming valid=plausible silver silver_verdict
SELECT symbol, count(*) - count(date) AS quarantined_rows, count(date) AS silver_rows, max(date) AS last_date
FROM (
    SELECT symbol, date FROM silver WHERE (FROM silver_verdict)
    UNION ALL
    SELECT symbol, NULL FROM screened WHERE fault IS NULL AND close NOT BETWEEN 0.01 AND 1e6)
GROUP BY symbol
