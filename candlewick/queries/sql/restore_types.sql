WITH parsed AS (
    SELECT symbol, source,
        if(regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001', try_cast(date AS DATE), NULL) AS date,
        try_cast(regexp_extract(COLUMNS(['open', 'high', 'low', 'close', 'volume', 'vwap']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE),
        timezone('UTC', try_cast(regexp_extract(COLUMNS(['ingested_at', 'transformed_at']),
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP))
    FROM archived_prices
)
SELECT symbol, date, if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
    try_cast(trunc(volume) AS BIGINT) AS volume, if(isfinite(vwap), vwap, NULL) AS vwap,
    source, ingested_at, transformed_at
FROM parsed
