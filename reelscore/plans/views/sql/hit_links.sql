SELECT seq, coalesce(search_term, 'UNKNOWN TITLE') AS title, coalesce(raw_data.external_urls['spotify'], '') AS link
FROM movie_albums
