SELECT release_year, count(*) AS pair_count, stddev_samp(x) AS rating_stddev, stddev_samp(y) AS popularity_stddev
FROM yearly_points
GROUP BY release_year
