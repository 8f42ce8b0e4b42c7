SELECT title_lower,
       coalesce(round_even(100 * sum(Total_Tracks) / nullif(count(Total_Tracks), 0), 0) / 100, 0) AS avg_tracks
FROM soundtracks
GROUP BY title_lower
