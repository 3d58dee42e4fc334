-- uses: signal_steps
SELECT b.symbol, b.date AS entry_date, b.close AS entry_close, s.date AS exit_date, s.close AS exit_close,
    (s.bar_no - b.bar_no)::INT AS bars_held, 100 * (s.close / b.close - 1) AS return_pct
FROM (FROM signal_steps WHERE signal_strength > 0) b
ASOF LEFT JOIN (FROM signal_steps WHERE signal_strength < 0) s ON s.symbol = b.symbol AND b.date < s.date
QUALIFY row_number() OVER (PARTITION BY b.symbol, s.date ORDER BY b.date) = 1
