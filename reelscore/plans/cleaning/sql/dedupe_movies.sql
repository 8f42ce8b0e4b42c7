SELECT movie_id, title, release_date, vote_average, vote_count, popularity,
       count(*) OVER film AS copies, min(movie_id) OVER film AS first_movie_id
FROM movies
WINDOW film AS (PARTITION BY title, release_date, if(title <> '' AND release_date <> '', NULL, movie_id))
QUALIFY row_number() OVER (film ORDER BY fetched_at DESC, movie_id DESC) = 1
