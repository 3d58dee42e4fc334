SELECT * FROM bronze_bars
