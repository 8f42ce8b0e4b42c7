SELECT movie_id, title, release_year, decade
FROM films
