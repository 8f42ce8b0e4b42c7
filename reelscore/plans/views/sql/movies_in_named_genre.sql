SELECT genre_id, movie_id, title
FROM genre_films
WHERE genre_id = (SELECT min(id) FROM genre_entries WHERE lower(name) = 'adventure')
