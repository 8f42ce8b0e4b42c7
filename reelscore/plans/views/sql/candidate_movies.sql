SELECT *, row_number() OVER (PARTITION BY genre_id ORDER BY vote_average DESC NULLS LAST, movie_id)::INT AS pool_rank
FROM widely_voted_movies
QUALIFY pool_rank <= 25
