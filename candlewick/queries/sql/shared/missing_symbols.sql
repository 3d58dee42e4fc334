-- uses: silver
SELECT symbol FROM watchlist ANTI JOIN silver USING (symbol)
