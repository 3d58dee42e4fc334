-- uses: signal_steps
SELECT date, side, (row_number() OVER (PARTITION BY date, side
    ORDER BY round(abs(change_pct), 9) DESC, symbol))::INT AS place,
    symbol, close, change_pct, composite_signal
FROM (
    SELECT *, if(close > previous, 'gainer', 'loser') AS side, 100 * (close / previous - 1) AS change_pct
    FROM signal_steps WHERE close != previous)
QUALIFY place <= 10
