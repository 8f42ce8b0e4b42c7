SELECT genre_id, count(*) AS point_count,
       if(min(x) < max(x) AND min(y) < max(y), if(abs(corr(y, x)) > 1e-9, corr(y, x), 0), NULL) AS correlation,
       if(min(x) < max(x), if(abs(regr_slope(y, x)) > 1e-9, regr_slope(y, x), 0), NULL) AS slope,
       if(min(x) < max(x), if(abs(regr_intercept(y, x)) > 1e-9, regr_intercept(y, x), 0), NULL) AS intercept
FROM (SELECT genre_id, vote_average AS x, Soundtrack_Popularity AS y FROM top_movies)
GROUP BY genre_id
