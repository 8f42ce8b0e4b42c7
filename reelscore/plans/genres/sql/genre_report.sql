SELECT asked_name AS genre_name, s.*,
       (SELECT count(release_year) FROM genre_timeline t WHERE t.genre_id = s.genre_id) AS timeline_years,
       (SELECT count(*) FROM top_movies t WHERE t.genre_id = s.genre_id) AS top_movie_count,
       (SELECT Movie_Title FROM top_movies t WHERE t.genre_id = s.genre_id AND rank = 1) AS top_movie,
       (SELECT correlation FROM rating_popularity_fit t WHERE t.genre_id = s.genre_id) AS correlation,
       (SELECT avg_tracks FROM avg_track_count t WHERE t.genre_id = s.genre_id) AS avg_tracks,
       (SELECT Composer FROM top_composers t WHERE t.genre_id = s.genre_id AND rank = 1) AS top_composer
FROM genre_lookup l JOIN genre_stats s ON s.genre_id = l.genre_id
WHERE asked_name IN (SELECT name FROM genre_entries)
