SELECT movie_id, album_id, Total_Tracks
FROM films JOIN soundtracks USING (title_lower)
