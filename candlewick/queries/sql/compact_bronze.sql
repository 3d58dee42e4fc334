-- uses: compacted
SELECT * FROM compacted
