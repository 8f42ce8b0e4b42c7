SELECT movie_id, search_term, status, album.id AS album_id,
       CASE WHEN status = 'stored'
            THEN (SELECT coalesce(max(seq), 0) FROM movie_albums)
                 + row_number() OVER (PARTITION BY status ORDER BY movie_id)
       END AS seq
FROM searched_movies
WHERE release_date BETWEEN '2025-01-01' AND '2025-01-02'
