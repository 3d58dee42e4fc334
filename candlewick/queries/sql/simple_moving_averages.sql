-- uses: silver
SELECT symbol, date, avg(close) OVER (w ROWS 19 PRECEDING) AS sma_20, avg(close) OVER (w ROWS 49 PRECEDING) AS sma_50,
    avg(close) OVER (w ROWS 199 PRECEDING) AS sma_200, avg(volume) OVER (w ROWS 19 PRECEDING) AS volume_sma_20
FROM silver
WINDOW w AS (PARTITION BY symbol ORDER BY date)
