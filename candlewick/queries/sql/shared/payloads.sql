WITH elements AS (
    SELECT request_id, generate_subscripts(items, 1) AS element_no, unnest(items) AS item
    FROM (SELECT request_id, json_extract(if(json_valid(body), body, NULL), '$.results[*]') AS items
          FROM range_responses WHERE status < 400)
), objects AS (
    SELECT request_id, NULL AS element_no, if(json_valid(body), body, NULL)::JSON AS item,
        json_extract(item, ['$.open', '$.high', '$.low', '$.close', '$.volume', '$.vwap']) AS fields
    FROM daily_responses WHERE status < 400
    UNION ALL
    SELECT *, json_extract(item, ['$.o', '$.h', '$.l', '$.c', '$.v', '$.vw']) FROM elements
), parsed AS (
    SELECT *, list_transform(fields::VARCHAR[], lambda field: CASE
        WHEN field IS NULL OR field IN ('null', '""', 'false', '{}', '[]') THEN 0
        WHEN field = 'true' THEN 1
        WHEN regexp_full_match(field, '"? *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"?')
            THEN try_cast(trim(field, '" ') AS DOUBLE) END) AS n
    FROM objects
)
SELECT request_id, element_no::INT AS element_no, try_cast(json_extract(item, '$.t')::VARCHAR AS DOUBLE) AS millis,
    n[1] AS open, n[2] AS high, n[3] AS low, n[4] AS close, try_cast(trunc(n[5]) AS BIGINT) AS volume, n[6] AS vwap,
    coalesce(json_type(item) = 'OBJECT' AND list_count(n) = 6 AND volume IS NOT NULL, false)
        AND NOT coalesce(regexp_matches(fields[5]::VARCHAR, '^".*[.eE]'), false) AS readable
FROM parsed
