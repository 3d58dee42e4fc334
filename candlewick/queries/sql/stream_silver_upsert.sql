-- uses: valid silver
SELECT * EXCLUDE (transformed_at)
FROM silver JOIN (SELECT symbol, date, count(*) AS load_count FROM valid GROUP BY ALL) USING (symbol, date)
