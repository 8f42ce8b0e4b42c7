SELECT count(Total_Tracks) AS pair_count, avg(Total_Tracks) AS avg_tracks
FROM matched_pairs
