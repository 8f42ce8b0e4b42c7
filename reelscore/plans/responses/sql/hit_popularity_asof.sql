WITH decisive AS (
    SELECT *
    FROM readings
    QUALIFY response_id = max(response_id) OVER (PARTITION BY album_id, read_at)
)
SELECT seq, h.album_id, response_id, read_at, popularity
FROM hits h ASOF LEFT JOIN decisive r ON r.album_id = h.album_id AND timezone('UTC', searched_at) >= read_at
