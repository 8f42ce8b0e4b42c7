SELECT movie_id, album_id, release_year AS movie_year,
       nullif(try_cast(regexp_extract(album_info.release_date, '^\d{4}') AS INT), 0) AS album_year,
       album_year - movie_year AS year_gap
FROM films JOIN soundtracks_raw ON title_lower = lower(movie_title)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY abs(year_gap) NULLS LAST, album_id) = 1
