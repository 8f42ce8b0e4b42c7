-- Movies with their title key, release year and decade.
SELECT *, lower(title) AS title_lower, year(released)::INT AS release_year, (year(released) // 10 * 10)::INT AS decade
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}') AND release_date NOT LIKE '0000%'
                THEN try_cast(release_date AS DATE) END AS released
    FROM movies
)
