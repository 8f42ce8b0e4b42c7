SELECT *
FROM clean_soundtracks
WHERE COLUMNS(*) IS NOT NULL
