SELECT coalesce(model_name, '(none)') AS model_name, make_timestamp(epoch_us(called_at))::DATE AS call_day,
    count(*) AS calls,
    count(*) FILTER (status_code = 200 AND reply_text IS NOT NULL) AS succeeded,
    count(*) FILTER (status_code = 429) AS rate_limited,
    calls - succeeded - rate_limited AS other_failures,
    make_timestamp(epoch_us(min(called_at) FILTER (status_code = 429))) AS first_limited_at
FROM (SELECT DISTINCT * FROM retry_calls)
GROUP BY 1, 2
