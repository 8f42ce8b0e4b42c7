-- Every movie that has a title, with its top hit.
WITH best AS (
    SELECT *
    FROM search_results
    QUALIFY row_number() OVER (
        PARTITION BY query
        ORDER BY rank, album.id NULLS LAST, album.total_tracks NULLS LAST, album.name NULLS LAST) = 1
)
SELECT movie_id, title AS search_term, release_date, rank, album,
       CASE WHEN rank IS NULL THEN 'no_hit' WHEN album.id IS NULL THEN 'error' ELSE 'stored' END AS status
FROM movies LEFT JOIN best ON query = title || ' Movie Sound Track'
WHERE title <> ''
