SELECT movie_id, title || ' Movie Sound Track' AS query
FROM movies
WHERE title <> ''
