-- uses: range_bars
SELECT * EXCLUDE (fetched_at) FROM range_bars
