-- uses: silver
SELECT symbol, date, period || '/' || width AS setting,
    avg(close) OVER w + width * stddev_samp(close) OVER w AS bb_upper,
    avg(close) OVER w AS bb_middle, avg(close) OVER w - width * stddev_samp(close) OVER w AS bb_lower
FROM (SELECT *, unnest([20, 50]) AS period, unnest([2, 3]) AS width FROM silver)
WINDOW w AS (PARTITION BY symbol, period ORDER BY date ROWS period - 1 PRECEDING)
