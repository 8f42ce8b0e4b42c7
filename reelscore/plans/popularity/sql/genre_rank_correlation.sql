SELECT genre_id, count(*) AS movie_count,
       if(min(popularity) < max(popularity) AND min(score) < max(score),
          corr((popularity_first + popularity_last) / 2, (score_first + score_last) / 2), NULL) AS spearman
FROM standings
GROUP BY genre_id
