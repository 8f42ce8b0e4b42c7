SELECT movie_id, title AS search_term
FROM movies
WHERE title <> ''
