SELECT album_year, row_number() OVER (PARTITION BY album_year ORDER BY count(*) DESC, label)::INT AS rank, label,
       count(*) AS album_count, count(*) / sum(count(*)) OVER (PARTITION BY album_year) AS share,
       avg(popularity) AS avg_popularity
FROM (SELECT try_cast(regexp_extract(album_details.release_date, '^\d{4}') AS INT) AS album_year,
             lower(trim(album_details.label, ' ')) AS label, album_details.popularity AS popularity
      FROM soundtracks_raw)
WHERE album_year > 0 AND label <> ''
GROUP BY album_year, label
QUALIFY rank <= 5
