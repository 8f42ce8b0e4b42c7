SELECT genre_id, release_year, avg(vote_average) AS Movie_Avg_Rating, avg(popularity) AS Movie_Avg_Popularity,
       count(*) AS Total_Movie_Counts,
       count(*) FILTER (fetched_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00') AS added_movies
FROM genre_films
WHERE release_date IS NOT NULL
GROUP BY ALL
