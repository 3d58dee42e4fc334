-- uses: signals
WITH votes AS (
    SELECT list_transform([1, 3, 9, 27], lambda place: code // place % 3 - 1) AS vote,
        list_transform(vote, lambda v: ['bearish', 'neutral', 'bullish'][v + 2]) AS labels, list_sum(vote) AS net
    FROM range(81) codes(code)
)
SELECT labels[1] AS signal_rsi, labels[2] AS signal_macd, labels[3] AS signal_bb, labels[4] AS signal_sma_cross,
    len(list_filter(vote, lambda v: v = 1))::INT AS bullish_count,
    len(list_filter(vote, lambda v: v = -1))::INT AS bearish_count,
    if(abs(net) > 2, 'strong_', '') || ['sell', 'neutral', 'buy'][sign(net) + 2] AS composite_signal,
    net / 4 AS signal_strength, coalesce(bars, 0) AS bar_count, coalesce(symbols, 0) AS symbol_count
FROM votes LEFT JOIN (
    SELECT [signal_rsi, signal_macd, signal_bb, signal_sma_cross] AS labels, count(*) AS bars,
        count(DISTINCT symbol) AS symbols
    FROM signals GROUP BY 1) USING (labels)
