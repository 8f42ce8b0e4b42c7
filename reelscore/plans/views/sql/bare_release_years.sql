SELECT movie_id, release_date, try_cast(release_date AS DOUBLE) AS bare_year
FROM movies
