-- uses: silver
SELECT symbol, date, 'missing_value' AS fault FROM silver
WHERE open IS NULL OR high IS NULL OR low IS NULL OR volume IS NULL
UNION ALL SELECT symbol, date, 'negative_volume' FROM silver WHERE volume < 0
UNION ALL SELECT symbol, date, 'high_below_low' FROM silver WHERE high < low
UNION ALL SELECT symbol, date, 'open_outside_range' FROM silver WHERE open NOT BETWEEN low AND high
UNION ALL SELECT symbol, date, 'close_outside_range' FROM silver WHERE close NOT BETWEEN low AND high
UNION ALL SELECT symbol, date, 'vwap_outside_range' FROM silver WHERE nullif(vwap, 0) NOT BETWEEN low AND high
