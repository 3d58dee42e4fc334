-- uses: silver steps
WITH RECURSIVE smoothed AS (
    SELECT symbol, date, bar_no, close AS ema_12, close AS ema_26, 0::DOUBLE AS macd_signal FROM steps WHERE bar_no = 1
    UNION ALL
    SELECT s.symbol, s.date, s.bar_no,
        p.ema_12 + (s.close - p.ema_12) * 2 / 13 AS fast,
        p.ema_26 + (s.close - p.ema_26) * 2 / 27 AS slow,
        p.macd_signal + (fast - slow - p.macd_signal) * 2 / 10
    FROM smoothed p JOIN steps s ON s.symbol = p.symbol AND s.bar_no = p.bar_no + 1
), framed AS (
    SELECT symbol, date,
        if(min(close) OVER w20 = max(close) OVER w20, close, avg(close) OVER w20) AS sma_20,
        if(min(close) OVER w50 = max(close) OVER w50, close, avg(close) OVER w50) AS sma_50,
        stddev_samp(close) OVER w20 AS sigma,
        sum(greatest(close - previous, 0)) OVER w14 AS gains,
        sum(greatest(previous - close, 0)) OVER w14 AS losses
    FROM steps
    WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING),
        w20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
        w50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
)
SELECT silver.*, sma_20, sma_50, ema_12, ema_26, 100 * (gains / nullif(gains + losses, 0)) AS rsi_14,
    ema_12 - ema_26 AS macd_line, macd_signal, macd_line - macd_signal AS macd_histogram,
    sma_20 + 2 * sigma AS bb_upper, sma_20 AS bb_middle, sma_20 - 2 * sigma AS bb_lower
FROM silver JOIN framed USING (symbol, date) JOIN smoothed USING (symbol, date)
