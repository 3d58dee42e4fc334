-- uses: valid silver
SELECT silver.* EXCLUDE (transformed_at),
    CASE WHEN first_load >= TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'inserted'
         WHEN ingested_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'updated' ELSE 'kept' END AS merge_action
FROM silver JOIN (SELECT symbol, date, min(ingested_at) AS first_load FROM valid GROUP BY ALL) USING (symbol, date)
