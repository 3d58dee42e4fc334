-- uses: steps
WITH RECURSIVE passes AS (
    SELECT symbol, date, ln(close / previous) AS log_return, 0 AS pass_no, false AS flagged FROM steps WHERE bar_no > 1
    UNION ALL
    SELECT symbol, date, log_return, pass_no + 1,
        stddev_samp(log_return) OVER w >= 1e-9
            AND abs(log_return - avg(log_return) OVER w) > 4 * stddev_samp(log_return) OVER w
    FROM (FROM passes QUALIFY NOT flagged AND (pass_no = 0 OR bool_or(flagged) OVER (PARTITION BY symbol)))
    WINDOW w AS (PARTITION BY symbol)
)
SELECT symbol, date, log_return, pass_no AS flagged_round FROM passes WHERE flagged
