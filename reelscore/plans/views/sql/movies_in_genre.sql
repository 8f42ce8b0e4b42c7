SELECT genre_id, movie_id, title
FROM genre_films
WHERE genre_id = 12
