WITH judged AS (
    SELECT genre_id, pool_rank, movie_id, title, count(album_id) AS soundtrack_count,
           CASE WHEN vote_average IS NULL THEN 'no_rating'
                WHEN count(album_id) = 0 THEN 'no_soundtrack'
                WHEN NOT bool_or(Soundtrack_Popularity IS NOT NULL AND Total_Tracks IS NOT NULL) THEN 'incomplete'
                WHEN row_number() OVER (PARTITION BY genre_id, title ORDER BY pool_rank) > 1 THEN 'repeated_title'
           END AS obstacle
    FROM candidate_movies LEFT JOIN soundtracks ON title_lower = lower(title)
    GROUP BY genre_id, pool_rank, movie_id, title, vote_average
)
SELECT * EXCLUDE (obstacle),
       coalesce(obstacle, if(row_number() OVER (PARTITION BY genre_id, obstacle ORDER BY pool_rank) <= 10,
                             'shown', 'below_cut')) AS status
FROM judged
