-- Where each movie with both measures stands in its genre.
SELECT genre_id, movie_id, title, popularity, score, count(*) OVER (PARTITION BY genre_id) AS genre_size,
       rank() OVER (PARTITION BY genre_id ORDER BY popularity) AS popularity_first,
       count(*) OVER (PARTITION BY genre_id ORDER BY popularity) AS popularity_last,
       rank() OVER (PARTITION BY genre_id ORDER BY score) AS score_first,
       count(*) OVER (PARTITION BY genre_id ORDER BY score) AS score_last
FROM genre_films JOIN title_scores USING (title_lower)
WHERE score IS NOT NULL AND popularity IS NOT NULL
