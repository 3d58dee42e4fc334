-- uses: bronze silver
SELECT layer, if(layer = 'silver', (SELECT count(*) FROM bronze), bars) AS rows_in, bars AS rows_out,
    if(layer = 'silver', (SELECT count(*) FROM bronze) - bars, 0) AS dropped, symbols
FROM (SELECT unnest(['silver', 'gold', 'signals']) AS layer, count(*) AS bars, count(DISTINCT symbol) AS symbols
    FROM silver)
