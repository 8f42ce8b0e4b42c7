SELECT genre_id, movie_id, title, vote_average, vote_count
FROM genre_films
WHERE vote_count > 10000
