SELECT DISTINCT id AS genre_id, id IN (SELECT genre_id FROM genre_timeline) AS has_timeline
FROM genre_entries
WHERE id IS NOT NULL
