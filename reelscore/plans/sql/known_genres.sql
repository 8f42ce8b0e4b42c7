-- Every genre id that is listed or used.
SELECT id AS genre_id
FROM genre_entries
WHERE id IS NOT NULL
UNION
SELECT genre_id
FROM genre_films
