-- The entries of all stored genre lists.
SELECT entry.id AS id, entry.name AS name
FROM (SELECT unnest(genres) AS entry FROM genres)
