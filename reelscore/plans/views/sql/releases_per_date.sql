SELECT release_date, count(*) AS movie_count
FROM releases_in_range
GROUP BY release_date
