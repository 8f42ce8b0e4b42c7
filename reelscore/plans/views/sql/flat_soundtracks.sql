SELECT *
FROM clean_soundtracks
