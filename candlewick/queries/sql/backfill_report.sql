-- uses: payloads range_bars
WITH asked AS (
    SELECT symbol, count(DISTINCT request_id) AS responses, count(element_no) AS elements
    FROM range_responses LEFT JOIN (FROM payloads WHERE element_no IS NOT NULL) USING (request_id) GROUP BY symbol
), got AS (
    SELECT symbol, count(DISTINCT request_id) AS useful, count(*) AS bars, count(DISTINCT date) AS days,
        min(date)::DATE AS first_date, max(date)::DATE AS last_date
    FROM range_bars GROUP BY symbol
)
SELECT symbol, symbol IN (FROM watchlist) AS tracked, coalesce(responses, 0) AS responses,
    coalesce(asked.responses, 0) - coalesce(useful, 0) AS empty_responses, coalesce(bars, 0) AS bars,
    coalesce(days, 0) AS days, coalesce(elements, 0) - coalesce(got.bars, 0) AS skipped_bars, first_date, last_date
FROM watchlist FULL JOIN asked USING (symbol) LEFT JOIN got USING (symbol)
