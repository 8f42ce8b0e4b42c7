WITH calendar AS (
    SELECT genre_id, unnest(generate_series(min(release_year), max(release_year)))::INT AS year
    FROM genre_films
    GROUP BY genre_id
), filled AS (
    SELECT c.genre_id, year, count(*) FILTER (release_year = year) AS movie_count, avg(vote_average) AS rating_5y
    FROM calendar c LEFT JOIN genre_films f ON f.genre_id = c.genre_id AND release_year BETWEEN year - 4 AND year
    GROUP BY ALL
)
SELECT genre_id, year AS release_year, movie_count, movie_count - lag(movie_count) OVER in_order AS count_change,
       (sum(movie_count) OVER in_order)::BIGINT AS running_count, rating_5y
FROM filled
WINDOW in_order AS (PARTITION BY genre_id ORDER BY year)
