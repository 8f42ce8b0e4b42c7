SELECT genre_id, count(Total_Tracks) AS pair_count,
       coalesce(round_even(100 * sum(Total_Tracks) / nullif(count(Total_Tracks), 0), 0) / 100, 0) AS avg_tracks
FROM known_genres LEFT JOIN genre_films USING (genre_id) LEFT JOIN soundtracks USING (title_lower)
GROUP BY genre_id
