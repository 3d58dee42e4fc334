-- uses: steps
WITH RECURSIVE smoothed AS (
    SELECT symbol, date, bar_no, unnest([[12, 26, 9], [3, 7, 3]]) AS n, close AS fast, close AS slow,
        0::DOUBLE AS signal
    FROM steps WHERE bar_no = 1
    UNION ALL
    SELECT s.symbol, s.date, s.bar_no, n, fast + (close - fast) * 2 / (n[1] + 1) AS new_fast,
        slow + (close - slow) * 2 / (n[2] + 1) AS new_slow, signal + (new_fast - new_slow - signal) * 2 / (n[3] + 1)
    FROM smoothed p JOIN steps s ON s.symbol = p.symbol AND s.bar_no = p.bar_no + 1
)
SELECT symbol, date, array_to_string(n, '/') AS setting, fast - slow AS macd_line, signal AS macd_signal,
    fast - slow - signal AS macd_histogram
FROM smoothed
