WITH grown AS (
    SELECT album_id, search_term, (0, seq) AS place FROM hits WHERE album_id IS NOT NULL
    UNION ALL
    SELECT album.id, search_term, (1, movie_id) FROM searched_movies WHERE status = 'stored'
),
asked AS (
    SELECT album_id, count(*) AS hit_count, first(coalesce(search_term, 'UNKNOWN TITLE') ORDER BY place) AS owner
    FROM grown
    GROUP BY album_id
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY album_id ORDER BY response_id) AS n FROM parse_album_responses),
decided AS (
    SELECT album_id, n, outcome = 'ok' AS found, name, popularity
    FROM numbered
    WHERE n <= 3 AND outcome IN ('ok', 'not_found')
    QUALIFY n = min(n) OVER (PARTITION BY album_id)
)
SELECT album_id, hit_count, coalesce(n, 3)::INT AS calls,
       CASE found WHEN true THEN 'found' WHEN false THEN 'missing' ELSE 'error' END AS outcome,
       if(found, owner, movie_title) AS movie_title, note,
       if(found, name, album_details.name) AS name, if(found, popularity, album_details.popularity) AS popularity
FROM asked LEFT JOIN decided USING (album_id) LEFT JOIN soundtracks_raw USING (album_id)
