-- uses: metrics
SELECT symbol, '$' || round(close, 2) AS close_text,
    if(close_change < 0, '-', '+') || round(abs(close_change), 2)
        || ' (' || if(change_pct < 0, '-', '+') || round(abs(change_pct), 2) || '%)' AS change_text,
    coalesce(round(rsi_14, 1)::VARCHAR, '—') AS rsi_text,
    '$' || round(sma_20, 2) AS sma_20_text, '$' || round(sma_50, 2) AS sma_50_text,
    if(macd_line < 0, '-', '') || round(abs(macd_line), 4) AS macd_text
FROM (SELECT symbol, COLUMNS(* EXCLUDE (symbol, date))::DECIMAL(38, 8) FROM metrics)
