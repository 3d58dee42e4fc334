-- uses: payloads
SELECT r.request_id, symbol, run_date AS date, open, high, low, close, volume, vwap, 'market_api' AS source, fetched_at,
    CASE WHEN readable THEN 'bar' WHEN status IN (403, 404) THEN 'no_data'
         WHEN status IS NULL OR status >= 400 THEN 'request_failed' ELSE 'bad_body' END AS outcome
FROM daily_responses r LEFT JOIN payloads p ON p.request_id = r.request_id AND element_no IS NULL
