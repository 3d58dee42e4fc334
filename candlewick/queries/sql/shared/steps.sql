-- uses: silver
SELECT symbol, date, close, row_number() OVER w AS bar_no, lag(close) OVER w AS previous,
    lead(close) OVER w AS next_close, lead(date) OVER w AS next_date
FROM silver
WINDOW w AS (PARTITION BY symbol ORDER BY date)
