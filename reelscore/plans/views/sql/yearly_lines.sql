SELECT release_year, count(*) AS pair_count,
       if(min(x) < max(x), if(abs(regr_slope(y, x)) > 1e-9, regr_slope(y, x), 0), NULL) AS slope,
       if(min(x) < max(x), if(abs(regr_intercept(y, x)) > 1e-9, regr_intercept(y, x), 0), NULL) AS intercept
FROM yearly_points
GROUP BY release_year
