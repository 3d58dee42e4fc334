-- uses: valid
SELECT * FROM valid
