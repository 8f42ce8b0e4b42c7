WITH RECURSIVE links AS (
    SELECT DISTINCT album_id, lower(search_term) AS title
    FROM hits
    WHERE album_id IS NOT NULL AND search_term <> ''
), neighbours AS (
    SELECT DISTINCT a.album_id, b.album_id AS other
    FROM links a JOIN links b USING (title)
), reachable AS (
    SELECT album_id, album_id AS origin
    FROM neighbours
    GROUP BY album_id
    HAVING album_id = min(other)
    UNION
    SELECT other, origin
    FROM reachable JOIN neighbours USING (album_id)
    WHERE origin < other
), labelled AS (
    SELECT album_id, min(origin) AS component_id
    FROM reachable
    GROUP BY album_id
)
SELECT DISTINCT album_id, component_id, count(DISTINCT album_id) OVER component AS album_count,
       count(DISTINCT title) OVER component AS title_count
FROM labelled JOIN links USING (album_id)
WINDOW component AS (PARTITION BY component_id)
