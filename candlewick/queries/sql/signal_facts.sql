-- uses: signals
SELECT * FROM signals
