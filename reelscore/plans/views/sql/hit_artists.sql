SELECT seq, generate_subscripts(raw_data.artists, 1)::INT AS position,
       unnest([a.name FOR a IN raw_data.artists]) AS artist
FROM movie_albums
