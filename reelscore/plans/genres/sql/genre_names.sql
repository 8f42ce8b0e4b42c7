SELECT row_number() OVER (ORDER BY name NULLS FIRST)::INT AS position, name
FROM genre_entries
GROUP BY name
