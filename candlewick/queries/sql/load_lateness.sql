-- uses: valid
WITH bars AS (
    SELECT date, make_timestamp(epoch_us(min(ingested_at)))::DATE - date AS wait,
        count(DISTINCT ingested_at) AS loads, count(DISTINCT close) AS closes
    FROM valid
    GROUP BY symbol, date
)
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS bars, count(*) FILTER (wait > 4) AS late_bars,
    count(*) FILTER (loads > 1) AS reloaded_bars, count(*) FILTER (closes > 1) AS corrected_bars,
    max(wait)::INT AS longest_wait_days
FROM bars
GROUP BY month_start
