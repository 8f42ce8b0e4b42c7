SELECT album_id, Soundtrack_Popularity AS popularity, Total_Tracks AS tracks,
       Total_Soundtrack_Duration_ms AS duration_ms
FROM clean_soundtracks
