SELECT album_id, first(raw_data.name ORDER BY seq) AS album_name, min(seq) AS owner_seq,
       coalesce(first(search_term ORDER BY seq), 'UNKNOWN TITLE') AS owner_title,
       count(DISTINCT nullif(lower(search_term), '')) AS title_count, count(*) AS hit_count
FROM hits
WHERE album_id IS NOT NULL
GROUP BY album_id
HAVING title_count >= 2
