SELECT min(seq) AS seq, search_term, album_id, first(raw_data.name ORDER BY seq) AS album_name, count(*) AS copies,
       timezone('UTC', min(searched_at)) AS first_searched_at, timezone('UTC', max(searched_at)) AS last_searched_at
FROM hits
WHERE album_id IS NOT NULL
GROUP BY search_term, album_id
