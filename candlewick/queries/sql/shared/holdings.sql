-- uses: steps
WITH averages AS (
    SELECT *, avg(close) OVER (PARTITION BY symbol, period ORDER BY date ROWS period - 1 PRECEDING) AS sma
    FROM (SELECT *, unnest([5, 10, 20, 50, 100, 200]) AS period FROM steps)
)
SELECT symbol, date, s.next_date, s.period AS short_period, l.period AS long_period,
    s.next_close IS NOT NULL AND s.sma - l.sma > 1e-9 * s.close AS held, if(held, s.next_close / s.close, 1) AS growth
FROM averages s JOIN averages l USING (symbol, date)
WHERE s.period <= 20 AND l.period >= 50
