SELECT movie_id, title, title_lower
FROM films
