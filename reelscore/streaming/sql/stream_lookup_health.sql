SELECT date_trunc('hour', timezone('UTC', requested_at)) AS hour_start, count(*) AS calls,
       count(*) FILTER (http_status = 200) AS ok_calls, count(*) FILTER (http_status = 404) AS missing_calls,
       count(*) FILTER (http_status = 429) AS throttled_calls,
       count(*) - ok_calls - missing_calls - throttled_calls AS failed_calls,
       count(*) FILTER (logged_at > requested_at + INTERVAL 10 MINUTE) AS late_calls,
       (throttled_calls + failed_calls) / count(*) AS error_rate
FROM calls
GROUP BY hour_start
