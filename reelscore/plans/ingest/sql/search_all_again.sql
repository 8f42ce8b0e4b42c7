SELECT search_term, album_id,
       (SELECT coalesce(max(seq), 0) FROM movie_albums) + row_number() OVER (ORDER BY search_term) AS seq
FROM (SELECT DISTINCT search_term, album.id AS album_id FROM searched_movies)
WHERE album_id IS NOT NULL
