SELECT movie_id, title, release_date
FROM movies
WHERE release_date BETWEEN '2025-01-01' AND '2025-01-02' AND title <> ''
