-- uses: steps
WITH RECURSIVE smoothed AS (
    SELECT symbol, date, bar_no, close AS ema_12, close AS ema_26, close AS ema_200 FROM steps WHERE bar_no = 1
    UNION ALL
    SELECT s.symbol, s.date, s.bar_no, ema_12 + (close - ema_12) * 2 / 13, ema_26 + (close - ema_26) * 2 / 27,
        ema_200 + (close - ema_200) * 2 / 201
    FROM smoothed p JOIN steps s ON s.symbol = p.symbol AND s.bar_no = p.bar_no + 1
)
SELECT * EXCLUDE (bar_no) FROM smoothed
