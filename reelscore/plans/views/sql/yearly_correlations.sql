SELECT release_year, count(*) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), if(abs(corr(y, x)) > 1e-9, corr(y, x), 0), NULL) AS correlation
FROM yearly_points
GROUP BY release_year
