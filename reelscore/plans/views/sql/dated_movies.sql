SELECT movie_id, release_date
FROM movies
WHERE release_date IS NOT NULL
