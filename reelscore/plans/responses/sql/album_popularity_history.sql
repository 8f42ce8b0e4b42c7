WITH marked AS (
    SELECT *,
           popularity IS DISTINCT FROM lag(popularity) OVER (PARTITION BY album_id ORDER BY read_at, response_id)
               AS opens
    FROM readings
), periods AS (
    SELECT album_id, version, popularity, min(read_at) AS valid_from, count(*) AS reading_count
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY album_id ORDER BY read_at, response_id)::INT AS version
          FROM marked)
    GROUP BY ALL
)
SELECT album_id, version, popularity, valid_from,
       lead(valid_from) OVER (PARTITION BY album_id ORDER BY version) AS valid_to, reading_count
FROM periods
