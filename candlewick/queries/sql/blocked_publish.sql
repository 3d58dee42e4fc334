-- uses: bronze=bronze_of_two_attempts silver
WITH candidates AS (
    SELECT attempt, count(close) AS staged_rows, min(close) AS low, max(close) AS high,
        EXISTS (FROM watchlist w WHERE attempt || w.symbol NOT IN (SELECT symbol FROM silver)) AS incomplete
    FROM (VALUES (1), (2)) attempts(attempt) LEFT JOIN silver ON symbol[1] = attempt::VARCHAR
    GROUP BY attempt
), audited AS (
    SELECT *, concat_ws(',', if(low < 0.01 OR high > 1e6, 'range_close', NULL), if(staged_rows = 0, 'row_count', NULL),
        if(incomplete, 'symbols_complete', NULL)) AS failed_checks, failed_checks = '' AS published
    FROM candidates
)
SELECT attempt, staged_rows, failed_checks, published,
    coalesce(last_value(if(published, staged_rows, NULL) IGNORE NULLS) OVER (ORDER BY attempt), 0) AS live_rows,
    last_value(if(published, high, NULL) IGNORE NULLS) OVER (ORDER BY attempt) AS live_max_close
FROM audited
