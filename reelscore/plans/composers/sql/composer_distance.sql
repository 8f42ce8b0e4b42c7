WITH RECURSIVE reached (artist, hops, via) USING KEY (artist) AS (
    (SELECT artist, 0, NULL::VARCHAR
     FROM (SELECT DISTINCT artist FROM album_artists) LEFT JOIN artist_links USING (artist)
     GROUP BY artist ORDER BY count(partner) DESC, artist LIMIT 1)
    UNION ALL
    SELECT partner, min(hops) + 1, min(artist)
    FROM reached JOIN artist_links USING (artist)
    WHERE partner NOT IN (SELECT artist FROM recurring.reached)
    GROUP BY partner
)
SELECT artist, hops, via
FROM (SELECT DISTINCT artist FROM album_artists) LEFT JOIN reached USING (artist)
