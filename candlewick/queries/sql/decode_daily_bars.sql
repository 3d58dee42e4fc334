-- uses: daily_bars
SELECT * EXCLUDE (fetched_at) FROM daily_bars
