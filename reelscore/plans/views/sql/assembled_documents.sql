SELECT album_id, coalesce(search_term, 'UNKNOWN TITLE') AS movie_title, raw_data.name AS hit_name, name AS catalog_name,
       raw_data.total_tracks AS hit_tracks, total_tracks AS catalog_tracks
FROM first_hits JOIN album_catalog ON id = album_id
