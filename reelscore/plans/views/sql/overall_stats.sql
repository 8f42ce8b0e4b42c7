SELECT avg(vote_average) AS Movie_Avg_Rating, avg(vote_count) AS Movie_Avg_VoteCount,
       avg(popularity) AS Movie_Avg_Popularity, count(*) AS Total_Movie_Counts
FROM movies
