WITH totals AS (SELECT artist, count(*) AS albums FROM album_artists GROUP BY artist)
SELECT l.artist AS artist_a, partner AS artist_b, weight AS shared_albums,
       weight / (a.albums + b.albums - weight) AS jaccard, avg_popularity
FROM artist_links l JOIN totals a ON a.artist = l.artist JOIN totals b ON b.artist = partner
WHERE l.artist < partner AND weight >= 2
