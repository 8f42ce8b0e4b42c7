-- Every two artists who share an album, in both directions.
SELECT a.artist, b.artist AS partner, count(*) AS weight, avg(a.popularity) AS avg_popularity
FROM album_artists a JOIN album_artists b ON a.id = b.id AND a.artist <> b.artist
GROUP BY ALL
