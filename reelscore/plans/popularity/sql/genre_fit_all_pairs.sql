SELECT genre_id, count(*) AS pair_count, stddev_samp(x) AS rating_stddev, stddev_samp(y) AS popularity_stddev,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (SELECT genre_id, vote_average AS x, Soundtrack_Popularity AS y
      FROM genre_films JOIN soundtracks USING (title_lower))
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY genre_id
