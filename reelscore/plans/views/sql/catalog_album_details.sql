SELECT id, name, release_date, total_tracks, album_type AS type, uri, coalesce(len(c.artists), 0)::INT AS artists,
       coalesce(len(c.tracks.items), 0)::INT AS tracks, popularity, label,
       coalesce(len(c.copyrights), 0)::INT AS copyrights
FROM album_catalog c
