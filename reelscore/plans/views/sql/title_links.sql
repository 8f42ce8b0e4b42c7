SELECT *
FROM movie_soundtrack_pairs
