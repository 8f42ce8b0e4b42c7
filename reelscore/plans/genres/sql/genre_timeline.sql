SELECT genre_id, release_year, avg(vote_average) AS Movie_Avg_Rating, avg(popularity) AS Movie_Avg_Popularity,
       count(*) AS Total_Movie_Counts
FROM genre_films
WHERE release_date IS NOT NULL
GROUP BY ALL
