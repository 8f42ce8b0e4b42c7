WITH built AS (
    SELECT album_id, coalesce(search_term, 'UNKNOWN TITLE') AS movie_title, raw_data.name AS album_name,
           raw_data.total_tracks AS total_tracks, raw_data.external_urls['spotify'] AS spotify_url,
           coalesce(len(raw_data.artists), 0)::INT AS artist_count, c.album_type AS type, c.popularity, c.label
    FROM first_hits JOIN album_catalog c ON c.id = album_id
)
SELECT built.album_id, if(s.album_id IS NULL, 'inserted', 'updated') AS action, built.* EXCLUDE (album_id), note
FROM built LEFT JOIN soundtracks_raw s ON s.album_id = built.album_id
UNION ALL
SELECT album_id, 'kept', movie_title, album_info.album_name, album_info.total_tracks, album_info.spotify_url,
       len(album_info.artists)::INT, album_details.type, album_details.popularity, album_details.label, note
FROM soundtracks_raw ANTI JOIN built USING (album_id)
