WITH batches AS (
    SELECT batch_id, count(*) AS size, count(DISTINCT (symbol, date)) AS keys, count(symbol) AS symbols,
        count(date) AS dates, count(close) AS closes, min(close) AS low, max(close) AS high
    FROM incoming_bars GROUP BY batch_id
)
SELECT batch_id, 'range_close' AS check_name, closes = 0 OR (low >= 0.01 AND high <= 1e6) AS passed, closes AS observed,
    low AS min_value, high AS max_value
FROM batches
UNION ALL SELECT batch_id, 'row_count_matches', size = keys, size, NULL, NULL FROM batches
UNION ALL SELECT batch_id, 'no_nulls_symbol', size = symbols, size - symbols, NULL, NULL FROM batches
UNION ALL SELECT batch_id, 'no_nulls_date', size = dates, size - dates, NULL, NULL FROM batches
UNION ALL SELECT batch_id, 'no_nulls_close', size = closes, size - closes, NULL, NULL FROM batches
