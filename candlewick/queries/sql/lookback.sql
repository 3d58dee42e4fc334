-- uses: ranges
SELECT * FROM ranges
