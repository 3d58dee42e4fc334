-- uses: silver silver_verdict
SELECT * FROM silver WHERE (FROM silver_verdict)
