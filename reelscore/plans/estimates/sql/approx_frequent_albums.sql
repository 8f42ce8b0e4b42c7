SELECT album.id AS album_id, count(*) AS hit_count, (sum(count(*)) OVER ())::BIGINT AS total_hits
FROM search_results
WHERE album.id IS NOT NULL
GROUP BY album.id
QUALIFY hit_count * 500 >= total_hits
