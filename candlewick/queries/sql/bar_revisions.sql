-- uses: valid
WITH loads AS (
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY symbol, date, ingested_at
        ORDER BY open DESC, high DESC, low DESC, close DESC) = 1
), versions AS (
    FROM loads QUALIFY close IS DISTINCT FROM lag(close) OVER (PARTITION BY symbol, date ORDER BY ingested_at)
)
SELECT symbol, date, (row_number() OVER w)::INT AS version_no, close, ingested_at AS valid_from,
    lead(ingested_at) OVER w AS valid_to
FROM versions
WINDOW w AS (PARTITION BY symbol, date ORDER BY ingested_at)
QUALIFY count(*) OVER (PARTITION BY symbol, date) > 1
