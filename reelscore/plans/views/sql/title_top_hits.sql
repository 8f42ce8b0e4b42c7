SELECT DISTINCT search_term, rank, album.id AS album_id, album.name AS album_name
FROM searched_movies
WHERE status <> 'no_hit'
