WITH albums AS (
    SELECT composer, count(DISTINCT album_id) AS album_count
    FROM composer_credits
    GROUP BY composer
), works AS (
    SELECT DISTINCT composer, movie_id
    FROM composer_credits
), main AS (
    SELECT composer, genre_id
    FROM works JOIN genre_films USING (movie_id)
    GROUP BY composer, genre_id
    QUALIFY row_number() OVER (PARTITION BY composer ORDER BY count(*) DESC, genre_id) = 1
)
SELECT composer, album_count, count(*) AS movie_count, min(release_year) AS first_year, max(release_year) AS last_year,
       avg(vote_average) AS avg_rating, genre_id AS main_genre_id
FROM works JOIN films USING (movie_id) JOIN albums USING (composer) LEFT JOIN main USING (composer)
GROUP BY ALL
