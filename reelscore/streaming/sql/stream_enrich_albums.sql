SELECT album_id, seq AS first_seq, coalesce(search_term, 'UNKNOWN TITLE') AS movie_title, raw_data.name AS album_name,
       raw_data.total_tracks AS total_tracks, popularity, label
FROM first_hits JOIN album_catalog ON id = album_id
