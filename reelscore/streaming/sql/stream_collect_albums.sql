SELECT movie_id, search_term, album.id AS album_id, rank AS hit_rank
FROM searched_movies
WHERE status = 'stored'
