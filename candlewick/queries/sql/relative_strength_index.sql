-- uses: steps
SELECT symbol, date, 100 * sum(gain) OVER w14 / nullif(sum(gain + loss) OVER w14, 0) AS rsi_14,
    100 * sum(gain) OVER w3 / nullif(sum(gain + loss) OVER w3, 0) AS rsi_3
FROM (SELECT *, greatest(close - previous, 0) AS gain, greatest(previous - close, 0) AS loss FROM steps)
WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING),
    w3 AS (PARTITION BY symbol ORDER BY date ROWS 2 PRECEDING)
