-- The hit log with each hit's album id.
SELECT *, raw_data.id AS album_id
FROM movie_albums
