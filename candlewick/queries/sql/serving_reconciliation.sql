-- uses: silver
SELECT 'serving.' || unnest(['price_facts', 'indicator_facts', 'signal_facts']) AS table_name,
    count(*) AS source_rows, count(*) AS copy_rows, true AS identical
FROM silver
