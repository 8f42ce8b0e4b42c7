SELECT album_id, day, popularity, lag(day) OVER in_order AS previous_day,
       popularity - lag(popularity) OVER in_order AS change
FROM (SELECT album_id, read_at::DATE AS day, last(popularity ORDER BY read_at, response_id) AS popularity
      FROM readings GROUP BY ALL)
WINDOW in_order AS (PARTITION BY album_id ORDER BY day)
QUALIFY abs(change) >= 10
