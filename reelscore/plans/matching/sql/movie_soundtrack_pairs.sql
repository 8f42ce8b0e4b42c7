SELECT movie_id, album_id, title, vote_average, Soundtrack_Popularity, Total_Tracks
FROM films LEFT JOIN soundtracks USING (title_lower)
