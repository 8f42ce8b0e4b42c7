SELECT id AS album_id, coalesce(len(tracks.items), 0)::INT AS listed_tracks,
       coalesce(list_sum([t.duration_ms FOR t IN tracks.items]), 0)::BIGINT AS duration_ms
FROM album_catalog
