-- uses: gold
WITH bars AS (
    SELECT rsi_14, sign(lead(close, 5) OVER (PARTITION BY symbol ORDER BY date) - close) AS move FROM gold
), settings AS (
    SELECT oversold, 100 - oversold AS overbought, unnest(['bullish', 'bearish']) AS direction
    FROM (SELECT unnest([20, 25, 30, 35, 40]) AS oversold)
)
SELECT oversold, overbought, direction, count(move) AS bar_count,
    avg((move = if(direction = 'bullish', 1, -1))::INT) AS hit_rate
FROM settings LEFT JOIN bars ON if(direction = 'bullish', oversold - rsi_14, rsi_14 - overbought) > 1e-9
GROUP BY ALL
