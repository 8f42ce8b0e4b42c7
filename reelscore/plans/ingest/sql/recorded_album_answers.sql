-- How each logged album's first recorded call ended.
WITH recorded AS (
    SELECT *
    FROM parse_album_responses
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY response_id) = 1
)
SELECT album_id,
       CASE recorded.outcome WHEN 'ok' THEN 'found' WHEN 'not_found' THEN 'missing' ELSE 'error' END AS outcome,
       name, popularity
FROM first_hits LEFT JOIN recorded USING (album_id)
