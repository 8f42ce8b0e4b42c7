-- The earliest hit of each album.
SELECT *
FROM hits
WHERE album_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY seq) = 1
