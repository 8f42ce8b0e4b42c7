SELECT album_id, name, release_date, total_tracks, album_type AS type, popularity, label
FROM first_hits LEFT JOIN album_catalog ON id = album_id
