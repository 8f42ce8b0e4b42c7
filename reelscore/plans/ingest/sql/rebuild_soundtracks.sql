SELECT c.id AS album_id, search_term AS Movie_Title, c.popularity AS Soundtrack_Popularity,
       album.total_tracks AS Total_Tracks,
       coalesce(array_to_string([a.name FOR a IN album.artists IF a.name <> ''], ', '), '') AS Artists,
       coalesce(list_sum([t.duration_ms FOR t IN c.tracks.items]), 0)::BIGINT AS Total_Soundtrack_Duration_ms
FROM searched_movies JOIN album_catalog c ON c.id = album.id
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY movie_id) = 1
