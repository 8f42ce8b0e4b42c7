SELECT genre_id, count(*) AS album_count, avg(minutes) AS mean_minutes,
       quantile_cont(minutes, 0.25) AS p25_minutes, quantile_cont(minutes, 0.5) AS median_minutes,
       quantile_cont(minutes, 0.75) AS p75_minutes, quantile_cont(minutes, 0.95) AS p95_minutes
FROM (SELECT DISTINCT genre_id, album_id, Total_Soundtrack_Duration_ms / 60000 AS minutes
      FROM genre_films JOIN soundtracks USING (title_lower))
WHERE minutes > 0
GROUP BY genre_id
