WITH answers AS (
    SELECT album_id, requested_at, min(response_id) AS response_id
    FROM album_responses
    WHERE http_status = 200
    GROUP BY ALL
), following AS (
    SELECT seq, h.album_id, response_id, epoch_us(requested_at) - epoch_us(searched_at) AS wait
    FROM hits h ASOF LEFT JOIN answers a ON a.album_id = h.album_id AND searched_at <= requested_at
    WHERE h.album_id IS NOT NULL
)
SELECT seq, album_id, if(wait <= 3600000000, response_id, NULL) AS response_id,
       if(wait <= 3600000000, wait // 1000000, NULL) AS wait_seconds
FROM following
