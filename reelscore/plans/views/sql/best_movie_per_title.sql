SELECT title, movie_id, vote_average
FROM movies
QUALIFY row_number() OVER (PARTITION BY title ORDER BY vote_average DESC NULLS LAST, movie_id) = 1
