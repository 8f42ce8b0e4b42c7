SELECT genre_id, avg(vote_average) AS Movie_Avg_Rating, avg(vote_count) AS Movie_Avg_VoteCount,
       avg(popularity) AS Movie_Avg_Popularity, count(*) AS Total_Movie_Counts,
       timezone('UTC', max(fetched_at)) AS last_fetched_at
FROM genre_films
GROUP BY genre_id
