-- uses: signals
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS age,
    lag(close, 1, close) OVER (PARTITION BY symbol ORDER BY date) AS previous
FROM signals
WHERE date BETWEEN DATE '2025-09-15' AND DATE '2026-03-14'
