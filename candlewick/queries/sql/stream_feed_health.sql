-- uses: daily_calls
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS responses,
    count(*) FILTER (outcome = 'bar') AS bars, count(*) FILTER (outcome = 'no_data') AS no_data,
    count(*) FILTER (outcome = 'request_failed') AS request_failed, count(*) FILTER (outcome = 'bad_body') AS bad_body
FROM daily_calls
GROUP BY 1
