-- uses: daily_calls
SELECT * EXCLUDE (outcome) FROM daily_calls WHERE outcome = 'bar'
