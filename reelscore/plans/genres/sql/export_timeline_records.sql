SELECT *
FROM genre_timeline
