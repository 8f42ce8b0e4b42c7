SELECT genre_id,
       row_number() OVER (PARTITION BY genre_id ORDER BY score_first - popularity_first DESC, movie_id)::INT AS rank,
       movie_id, title, popularity, score, (score_first - popularity_first) / genre_size AS gap
FROM standings
QUALIFY rank <= 20
