-- uses: screened
SELECT * EXCLUDE (fault), coalesce(fault, 'superseded') AS reason
FROM screened
QUALIFY fault IS NOT NULL OR row_number() OVER (
    PARTITION BY symbol, date, fault
    ORDER BY ingested_at DESC, open DESC, high DESC, low DESC, close DESC, volume DESC, vwap DESC, source DESC) > 1
