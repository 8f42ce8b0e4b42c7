SELECT *
FROM genre_labels
WHERE genre_id = (SELECT min(id) FROM genre_entries WHERE lower(name) = 'adventure')
