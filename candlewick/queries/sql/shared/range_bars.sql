-- uses: payloads
SELECT request_id, element_no, symbol,
    try(DATE '1970-01-01' + floor(millis / 86400000)::INT)::VARCHAR AS date,
    open, high, low, close, volume, vwap, 'market_api' AS source, fetched_at
FROM range_responses JOIN payloads USING (request_id)
WHERE element_no IS NOT NULL AND readable AND millis >= -62135596800000 AND millis < 253402300800000
