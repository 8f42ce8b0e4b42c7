WITH marked AS (
    SELECT *, coalesce(requested_at > lag(requested_at) OVER in_order + INTERVAL 10 MINUTE, true) AS opens
    FROM calls
    WINDOW in_order AS (PARTITION BY album_id ORDER BY requested_at, response_id)
)
SELECT album_id, timezone('UTC', min(requested_at)) AS first_at, timezone('UTC', max(requested_at)) AS last_at,
       count(*) AS calls, count(*) FILTER (http_status = 200) AS ok_calls,
       last(http_status ORDER BY requested_at, response_id) AS last_status
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY album_id ORDER BY requested_at, response_id) AS burst FROM marked)
GROUP BY album_id, burst
