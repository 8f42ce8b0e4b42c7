SELECT title_lower, count(DISTINCT movie_id) AS movie_count, count(DISTINCT album_id) AS soundtrack_count,
       count(*) AS pair_count, count(DISTINCT release_year) AS year_count,
       count(*) / sum(count(*)) OVER () AS pair_share
FROM films JOIN soundtracks USING (title_lower)
GROUP BY title_lower
QUALIFY pair_count > 1
