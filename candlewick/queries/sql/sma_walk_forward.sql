-- uses: holdings
WITH years AS (
    SELECT symbol, year(next_date)::INT AS test_year, short_period, long_period, count(*) AS size,
        product(growth) AS growth
    FROM holdings WHERE next_date IS NOT NULL GROUP BY ALL
), trained AS (
    SELECT symbol, test_year, short_period, long_period, 100 * (product(growth) OVER earlier - 1) AS train_return_pct,
        100 * (growth - 1) AS test_return_pct
    FROM years
    WINDOW earlier AS (
        PARTITION BY symbol, short_period, long_period ORDER BY test_year
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY sum(size) OVER earlier >= 60
), leaders AS (
    SELECT *, max(test_return_pct) FILTER (short_period = 20 AND long_period = 50) OVER w AS default_return_pct
    FROM trained
    WINDOW w AS (PARTITION BY symbol, test_year)
    QUALIFY max(train_return_pct) OVER w - train_return_pct <= 1e-7
)
SELECT * FROM leaders QUALIFY row_number() OVER (PARTITION BY symbol, test_year ORDER BY short_period, long_period) = 1
