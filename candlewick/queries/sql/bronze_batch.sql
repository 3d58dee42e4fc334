SELECT * EXCLUDE (missing_field),
    if(missing_field IS NULL, TIMESTAMPTZ '2026-03-14 21:30:00+00', NULL) AS ingested_at, missing_field
FROM (
    SELECT *, CASE WHEN symbol IS NULL THEN 'symbol' WHEN date IS NULL THEN 'date' WHEN source IS NULL THEN 'source'
        END AS missing_field
    FROM incoming_bars)
