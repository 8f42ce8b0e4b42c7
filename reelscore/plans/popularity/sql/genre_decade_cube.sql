WITH cells AS (
    SELECT 'genre_decade' AS level, genre_id, decade, title_lower, vote_average
    FROM genre_films
    UNION ALL SELECT 'genre', genre_id, NULL, title_lower, vote_average FROM genre_films
    UNION ALL SELECT 'decade', NULL, decade, title_lower, vote_average FROM films
    UNION ALL SELECT 'all', NULL, NULL, title_lower, vote_average FROM films
)
SELECT level, genre_id, decade, count(*) AS movie_count, count(score) AS scored_count,
       avg(vote_average) AS avg_rating, avg(score) AS avg_score
FROM cells LEFT JOIN title_scores USING (title_lower)
GROUP BY ALL
