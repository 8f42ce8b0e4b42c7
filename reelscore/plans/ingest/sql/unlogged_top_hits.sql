-- What a backfill has to append, apart from the sequence numbers.
SELECT DISTINCT search_term, album.id AS album_id
FROM searched_movies ANTI JOIN movie_albums USING (search_term)
WHERE status = 'stored'
