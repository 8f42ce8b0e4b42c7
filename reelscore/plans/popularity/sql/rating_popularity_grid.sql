SELECT genre_id, floor(vote_average)::INT AS rating_band,
       count(*) FILTER (score < 20) AS score_under_20, count(*) FILTER (score // 20 = 1) AS score_20_39,
       count(*) FILTER (score // 20 = 2) AS score_40_59, count(*) FILTER (score // 20 = 3) AS score_60_79,
       count(*) FILTER (score >= 80) AS score_80_up, count(*) FILTER (score IS NULL) AS no_score
FROM genre_films LEFT JOIN title_scores USING (title_lower)
WHERE vote_average IS NOT NULL
GROUP BY ALL
