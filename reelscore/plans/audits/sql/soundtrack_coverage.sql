SELECT genre_id, decade, count(*) AS movie_count,
       count(*) FILTER (title || ' Movie Sound Track' IN (SELECT query FROM search_results)) AS with_results,
       count(*) FILTER (title IN (SELECT search_term FROM movie_albums)) AS with_hit,
       count(*) FILTER (title_lower IN (SELECT title_lower FROM soundtracks)) AS with_soundtrack,
       count(*) FILTER (title_lower IN (SELECT lower(Movie_Title) FROM complete_soundtracks)) AS with_complete,
       count(*) FILTER (title_lower IN (SELECT title_lower FROM soundtracks)) / count(*) AS coverage
FROM genre_films
GROUP BY genre_id, decade
