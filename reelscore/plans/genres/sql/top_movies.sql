WITH per_title AS (
    SELECT *
    FROM candidate_movies JOIN soundtracks ON title_lower = lower(title)
    WHERE vote_average IS NOT NULL AND Soundtrack_Popularity IS NOT NULL AND Total_Tracks IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY genre_id, title ORDER BY pool_rank, album_id) = 1
)
SELECT genre_id, row_number() OVER (PARTITION BY genre_id ORDER BY pool_rank)::INT AS rank, vote_average, vote_count,
       Movie_Title, Soundtrack_Popularity, Total_Tracks, Total_Soundtrack_Duration_ms, Artists
FROM per_title
QUALIFY rank <= 10
