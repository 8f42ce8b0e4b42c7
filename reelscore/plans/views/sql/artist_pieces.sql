SELECT album_id, generate_subscripts(pieces, 1)::INT AS position, unnest(pieces) AS piece
FROM (SELECT album_id, string_split(Artists, ',') AS pieces FROM clean_soundtracks)
