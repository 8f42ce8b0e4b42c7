-- Going through a decimal makes a mean such as 6.135 the exact tie that it stands for.
WITH figures (genre_id, label, figure, decimals, unit, fallback) AS (
    SELECT genre_id, 'Avg Rating', Movie_Avg_Rating, 2, '', NULL
    FROM genre_stats
    UNION ALL SELECT genre_id, 'Avg Vote Count', Movie_Avg_VoteCount, 0, '', NULL FROM genre_stats
    UNION ALL SELECT genre_id, 'Avg Popularity', Movie_Avg_Popularity, 2, '', NULL FROM genre_stats
    UNION ALL SELECT genre_id, 'Total Movies', Total_Movie_Counts, 0, '', NULL FROM genre_stats
    UNION ALL SELECT genre_id, 'Correlation Coefficient', correlation, 3, '', 'Not enough variance to compute.'
              FROM rating_popularity_fit
    UNION ALL SELECT genre_id, 'Average Track Count', avg_tracks, 2, ' tracks', NULL
              FROM avg_track_count
              WHERE avg_tracks <> 0
)
SELECT genre_id, label,
       coalesce(printf('%.' || decimals || 'f',
                       round_even((figure * 10 ** decimals)::DECIMAL(30, 9), 0) / 10 ** decimals) || unit,
                       fallback) AS value
FROM figures
