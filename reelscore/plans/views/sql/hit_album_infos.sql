SELECT seq, album_id, raw_data.name AS album_name, raw_data.release_date AS release_date,
       raw_data.total_tracks AS total_tracks, raw_data.external_urls['spotify'] AS spotify_url,
       to_json(coalesce([a.name FOR a IN raw_data.artists], []))::VARCHAR AS artists
FROM hits
