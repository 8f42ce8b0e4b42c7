SELECT movie_id, release_date, released
FROM films
