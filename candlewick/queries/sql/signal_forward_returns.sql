-- uses: signal_steps
WITH outcomes AS (
    SELECT s.*, later.close AS later_close
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM signal_steps) s
    JOIN signal_steps later ON later.symbol = s.symbol AND later.bar_no = s.bar_no + horizon
)
SELECT signal_name, signal_value, horizon, count(*) AS bar_count,
    avg(100 * (later_close / close - 1)) AS mean_return_pct,
    avg((later_close > close)::INT) AS up_share
FROM outcomes UNPIVOT (signal_value FOR signal_name
    IN (signal_rsi, signal_macd, signal_bb, signal_sma_cross, composite_signal))
GROUP BY signal_name, signal_value, horizon
