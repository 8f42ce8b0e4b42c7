WITH compared AS (
    SELECT album_id, c.popularity - d.popularity AS popularity_change,
           CASE WHEN c.id IS NULL THEN 'withdrawn' WHEN d IS NULL THEN 'no_details' ELSE 'changed' END AS status,
           concat_ws(',',
               if(d.name IS DISTINCT FROM c.name, 'name', NULL),
               if(d.release_date IS DISTINCT FROM c.release_date, 'release_date', NULL),
               if(d.total_tracks IS DISTINCT FROM c.total_tracks, 'total_tracks', NULL),
               if(d.type IS DISTINCT FROM c.album_type, 'type', NULL),
               if(d.uri IS DISTINCT FROM c.uri, 'uri', NULL),
               if(d.artists IS DISTINCT FROM c.artists, 'artists', NULL),
               if(d.tracks IS DISTINCT FROM c.tracks, 'tracks', NULL),
               if(d.popularity IS DISTINCT FROM c.popularity, 'popularity', NULL),
               if(d.label IS DISTINCT FROM c.label, 'label', NULL),
               if(d.copyrights IS DISTINCT FROM c.copyrights, 'copyrights', NULL)) AS differences
    FROM (SELECT album_id, album_details AS d FROM soundtracks_raw) LEFT JOIN album_catalog c ON c.id = album_id
)
SELECT album_id, status, if(status = 'changed', differences, NULL) AS changed_fields, popularity_change
FROM compared
WHERE status <> 'changed' OR differences <> ''
