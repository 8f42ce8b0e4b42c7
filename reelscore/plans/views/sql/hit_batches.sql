SELECT seq, album_id, row_number() OVER (ORDER BY seq) AS position, (position - 1) // 3000 + 1 AS batch_no
FROM hits
