SELECT genre_id, release_year,
       row_number() OVER (PARTITION BY genre_id, release_year ORDER BY Soundtrack_Popularity DESC, album_id)::INT
           AS rank,
       album_id, min(movie_id) AS movie_id, Movie_Title, Soundtrack_Popularity
FROM genre_films JOIN soundtracks USING (title_lower)
WHERE release_year IS NOT NULL AND Soundtrack_Popularity IS NOT NULL
GROUP BY genre_id, release_year, album_id, Movie_Title, Soundtrack_Popularity
QUALIFY rank <= 3
