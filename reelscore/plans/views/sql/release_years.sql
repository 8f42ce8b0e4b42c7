SELECT movie_id, title, release_year
FROM films
