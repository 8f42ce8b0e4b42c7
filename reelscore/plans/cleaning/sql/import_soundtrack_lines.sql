SELECT album_id, 'store' AS origin, movie_title, album_info.total_tracks AS total_tracks,
       album_details.popularity AS popularity, note
FROM soundtracks_raw
UNION ALL
SELECT album_id, 'export', Movie_Title, Total_Tracks, Soundtrack_Popularity, NULL
FROM stream_clean_soundtracks ANTI JOIN soundtracks_raw USING (album_id)
