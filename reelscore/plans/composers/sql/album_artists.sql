-- Each catalog album's distinct artists, without the compilation credit.
SELECT id, popularity,
       unnest(list_distinct([a.name FOR a IN artists IF a.name NOT IN ('', 'Various Artists')])) AS artist
FROM album_catalog
