-- uses: gold
WITH sided AS (
    SELECT *,
        if(abs(macd_line - macd_signal) > 1e-9 * close, sign(macd_line - macd_signal), 0) AS macd_side,
        if(abs(sma_20 - sma_50) > 1e-9 * close, sign(sma_20 - sma_50), 0) AS sma_side
    FROM gold
), labelled AS (
    SELECT symbol, date, close, rsi_14, macd_line, macd_signal AS macd_signal_line, bb_upper, bb_lower, sma_20, sma_50,
        CASE WHEN 30 - rsi_14 > 1e-9 THEN 'bullish' WHEN rsi_14 - 70 > 1e-9 THEN 'bearish'
             ELSE 'neutral' END AS signal_rsi,
        CASE WHEN macd_side = 1 AND lag(macd_side) OVER w = -1 THEN 'bullish'
             WHEN macd_side = -1 AND lag(macd_side) OVER w = 1 THEN 'bearish' ELSE 'neutral' END AS signal_macd,
        CASE WHEN bb_lower - close > 1e-9 * close THEN 'bullish' WHEN close - bb_upper > 1e-9 * close THEN 'bearish'
             ELSE 'neutral' END AS signal_bb,
        CASE WHEN sma_side = 1 AND lag(sma_side) OVER w = -1 THEN 'bullish'
             WHEN sma_side = -1 AND lag(sma_side) OVER w = 1 THEN 'bearish' ELSE 'neutral' END AS signal_sma_cross
    FROM sided
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
), counted AS (
    SELECT *,
        (signal_rsi = 'bullish')::INT + (signal_macd = 'bullish')::INT
            + (signal_bb = 'bullish')::INT + (signal_sma_cross = 'bullish')::INT AS bullish_count,
        (signal_rsi = 'bearish')::INT + (signal_macd = 'bearish')::INT
            + (signal_bb = 'bearish')::INT + (signal_sma_cross = 'bearish')::INT AS bearish_count
    FROM labelled
)
SELECT *,
    ['strong_sell', 'strong_sell', 'sell', 'sell', 'neutral', 'buy', 'buy', 'strong_buy', 'strong_buy']
        [bullish_count - bearish_count + 5] AS composite_signal,
    (bullish_count - bearish_count) / 4 AS signal_strength
FROM counted
