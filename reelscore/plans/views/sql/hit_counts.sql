SELECT count(*) AS hit_count, count(album_id) AS id_count, count(DISTINCT album_id) AS album_count
FROM hits
