-- uses: silver range_bars
WITH offers AS (
    FROM range_bars SEMI JOIN bronze_bars USING (symbol, date)
    WHERE close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, request_id DESC, element_no DESC) = 1
)
SELECT o.symbol, o.date::DATE AS date, request_id, o.close AS offered_close, s.close AS stored_close,
    100 * (o.close / s.close - 1) AS difference_pct
FROM offers o LEFT JOIN silver s ON s.symbol = o.symbol AND s.date = o.date::DATE
WHERE o.close IS DISTINCT FROM s.close
