-- uses: silver
WITH presets(preset, start_date) AS (
    VALUES ('1M', DATE '2026-02-12'), ('3M', DATE '2025-12-14'), ('6M', DATE '2025-09-15'), ('1Y', DATE '2025-03-14'),
        ('YTD', DATE '2026-01-01')
), bars AS (
    SELECT *, lag(close) OVER w AS previous, max(close) OVER w AS peak
    FROM silver JOIN presets ON date BETWEEN start_date AND DATE '2026-03-14'
    WINDOW w AS (PARTITION BY symbol, preset ORDER BY date)
)
SELECT symbol, preset, start_date, count(*)::INT AS bar_count,
    100 * (arg_max(close, date) / arg_min(close, date) - 1) AS return_pct,
    stddev_samp(100 * (close / previous - 1)) AS volatility_pct, max(100 * (1 - close / peak)) AS max_drawdown_pct
FROM bars
GROUP BY symbol, preset, start_date
