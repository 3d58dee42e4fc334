-- uses: signal_steps
SELECT date, count(*) AS symbols, count(*) FILTER (close > previous) AS advancers,
    count(*) FILTER (close < previous) AS decliners,
    (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line,
    count(*) FILTER (composite_signal = 'strong_buy') AS strong_buy, count(*) FILTER (composite_signal = 'buy') AS buy,
    count(*) FILTER (composite_signal = 'neutral') AS neutral, count(*) FILTER (composite_signal = 'sell') AS sell,
    count(*) FILTER (composite_signal = 'strong_sell') AS strong_sell, avg(signal_strength) AS mean_strength
FROM signal_steps
GROUP BY date
