WITH logged AS (
    SELECT search_term, arg_max(album_id, seq) AS logged_album_id
    FROM hits
    WHERE album_id IS NOT NULL AND search_term IS NOT NULL
    GROUP BY search_term
)
SELECT search_term, logged_album_id, first(album.id ORDER BY rank, album.id) AS current_album_id,
       min(rank) FILTER (album.id = logged_album_id) AS logged_album_rank,
       CASE WHEN current_album_id IS NULL THEN 'no_results' WHEN current_album_id = logged_album_id THEN 'same'
            WHEN logged_album_rank IS NOT NULL THEN 'demoted' ELSE 'replaced' END AS status
FROM logged LEFT JOIN search_results ON query = search_term || ' Movie Sound Track' AND album.id IS NOT NULL
GROUP BY search_term, logged_album_id
