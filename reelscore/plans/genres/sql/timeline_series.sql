SELECT genre_id, release_year AS "Year", unnest(['avg_rating', 'avg_popularity', 'movie_count']) AS metric,
       unnest([Movie_Avg_Rating, Movie_Avg_Popularity, Total_Movie_Counts]) AS value
FROM genre_timeline
WHERE release_year IS NOT NULL AND Movie_Avg_Rating IS NOT NULL AND Movie_Avg_Popularity IS NOT NULL
