SELECT id AS album_id, first(id) OVER (recording ORDER BY popularity DESC NULLS LAST, id) AS main_album_id,
       count(*) OVER recording AS group_size, len(durations)::INT AS listed_tracks
FROM (SELECT id, popularity, list_sort([t.duration_ms FOR t IN tracks.items]) AS durations FROM album_catalog)
WHERE len(durations) >= 3 AND len([ms FOR ms IN durations IF ms > 0]) = len(durations)
WINDOW recording AS (PARTITION BY durations)
QUALIFY group_size > 1
