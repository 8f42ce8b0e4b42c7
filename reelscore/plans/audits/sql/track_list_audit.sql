SELECT album_id,
       CASE WHEN listed_tracks = 0 THEN 'no_list' WHEN total_tracks IS NULL THEN 'no_total'
            WHEN listed_tracks < total_tracks THEN 'short_list' WHEN listed_tracks > total_tracks THEN 'long_list'
            WHEN untimed_tracks > 0 THEN 'untimed' END AS problem,
       total_tracks, listed_tracks, untimed_tracks
FROM (SELECT album_id, album_info.total_tracks AS total_tracks,
             coalesce(len(album_details.tracks.items), 0)::INT AS listed_tracks,
             coalesce(len([1 FOR t IN album_details.tracks.items IF coalesce(t.duration_ms, 0) <= 0]), 0)::INT
                 AS untimed_tracks
      FROM soundtracks_raw)
WHERE problem IS NOT NULL
