-- uses: bronze=bronze_of_two_builds signals
SELECT n.symbol[2:] AS symbol, n.date, o.close AS old_close, n.close AS new_close,
    o.composite_signal AS old_signal, n.composite_signal AS new_signal,
    CASE WHEN o.close IS NULL THEN 'late_bar' WHEN o.close != n.close THEN 'corrected_close'
         ELSE 'changed_history' END AS cause
FROM signals n LEFT JOIN signals o ON o.symbol = '1' || n.symbol[2:] AND o.date = n.date
WHERE n.symbol[1] = '2' AND n.date < DATE '2026-03-01'
    AND (o.close IS DISTINCT FROM n.close OR o.composite_signal != n.composite_signal)
