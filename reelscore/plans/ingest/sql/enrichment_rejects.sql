SELECT album_id, if(album_id IS NULL, 'no_id', 'no_details') AS reason, count(*) AS hit_count,
       min(seq) AS first_seq, first(search_term ORDER BY seq) AS search_term
FROM hits ANTI JOIN album_catalog ON id = album_id
GROUP BY album_id
UNION ALL
SELECT album_id, 'no_hit', 0, NULL, NULL
FROM soundtracks_raw ANTI JOIN hits USING (album_id)
