-- uses: signals steps
SELECT signals.*, bar_no, previous, next_close FROM signals JOIN steps USING (symbol, date)
