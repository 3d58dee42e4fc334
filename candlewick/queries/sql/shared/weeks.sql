-- uses: days=silver
SELECT symbol, date_trunc('week', date)::DATE AS date, count(*)::INT AS bar_count,
    first(open ORDER BY days.date) AS open,
    max(high) AS high, min(low) AS low, last(close ORDER BY days.date) AS close,
    try_cast(sum(volume) AS BIGINT) AS volume
FROM days
GROUP BY 1, 2
