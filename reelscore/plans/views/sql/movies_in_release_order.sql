SELECT movie_id, title, release_year,
       row_number() OVER (ORDER BY release_year NULLS FIRST, title NULLS FIRST, movie_id) AS position
FROM films
