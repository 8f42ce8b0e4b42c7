SELECT genre_id, avg(vote_average) AS Movie_Avg_Rating, avg(vote_count) AS Movie_Avg_VoteCount,
       avg(popularity) AS Movie_Avg_Popularity, count(movie_id) AS Total_Movie_Counts
FROM known_genres LEFT JOIN genre_films USING (genre_id)
GROUP BY genre_id
