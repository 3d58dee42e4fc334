-- uses: signal_steps
WITH RECURSIVE walk AS (
    SELECT DISTINCT symbol, 0::BIGINT AS bar_no, NULL::BIGINT AS entry_no, NULL::DOUBLE AS peak, false AS stopped
    FROM signal_steps
    UNION ALL
    SELECT symbol, bar_no, if(holding, entry_no, if(signal_strength > 0, bar_no, NULL)),
        if(holding, greatest(peak, close), close), holding AND close < 0.9 * peak - 1e-9
    FROM (
        SELECT s.*, entry_no, peak, entry_no IS NOT NULL AND NOT stopped AS holding
        FROM walk w JOIN signal_steps s ON s.symbol = w.symbol AND s.bar_no = w.bar_no + 1)
)
SELECT symbol, min(date) AS entry_date, arg_min(close, date) AS entry_close, max(date) FILTER (stopped) AS exit_date,
    max(close) FILTER (stopped) AS exit_close, (max(bar_no) FILTER (stopped) - entry_no)::INT AS bars_held,
    100 * (exit_close / entry_close - 1) AS return_pct, max(peak) AS peak_close
FROM walk JOIN signal_steps USING (symbol, bar_no)
WHERE entry_no IS NOT NULL
GROUP BY symbol, entry_no
