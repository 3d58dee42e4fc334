-- uses: screened
SELECT * EXCLUDE (fault) REPLACE (try_cast(date AS DATE) AS date)
FROM screened WHERE fault IS NULL AND close BETWEEN 0.01 AND 1e6
