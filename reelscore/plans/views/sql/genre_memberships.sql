SELECT movie_id, genre_id
FROM genre_films
