SELECT album_id, movie_title AS Movie_Title, album_details.popularity AS Soundtrack_Popularity,
       album_info.total_tracks AS Total_Tracks,
       coalesce(array_to_string([a FOR a IN album_info.artists IF a <> ''], ', '), '') AS Artists,
       coalesce(list_sum([t.duration_ms FOR t IN album_details.tracks.items]), 0)::BIGINT
           AS Total_Soundtrack_Duration_ms
FROM soundtracks_raw
