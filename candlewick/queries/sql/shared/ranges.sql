SELECT view_id, symbol,
    CASE coalesce(preset, '6M') WHEN '1M' THEN end_date - 30 WHEN '3M' THEN end_date - 90 WHEN '6M' THEN end_date - 180
        WHEN '1Y' THEN end_date - 365 WHEN 'YTD' THEN make_date(year(end_date), 1, 1) END AS start_date,
    end_date
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(requested_at))::DATE AS end_date FROM chart_requests)
