WITH placed AS (
    SELECT seq, row_number() OVER (ORDER BY seq) AS position, c.id IS NOT NULL AS known,
           seq = min(seq) OVER (PARTITION BY album_id) AS owns
    FROM hits LEFT JOIN album_catalog c ON c.id = album_id
)
SELECT (position - 1) // 3000 + 1 AS batch_no, min(position) AS first_position, max(position) AS last_position,
       min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) FILTER (known AND owns) AS stored_hits,
       count(*) FILTER (known AND NOT owns) AS repeated_hits,
       count(*) FILTER (NOT known) AS rejected_hits
FROM placed
GROUP BY ALL
