SELECT lower(Movie_Title) AS title_lower, *
FROM clean_soundtracks
