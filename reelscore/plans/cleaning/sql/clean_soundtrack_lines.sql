WITH fields AS (
    SELECT line_no, doc -> '$.movie_title' AS title, doc -> '$.album_details.popularity' AS popularity,
           doc -> '$.album_info.total_tracks' AS track_count,
           if(json_type(doc, '$.album_info.artists') = 'ARRAY',
              json_extract(doc, '$.album_info.artists[*]'), [json_extract(doc, '$.album_info.artists')]) AS credits,
           json_extract(doc, '$.album_details.tracks.items[*].duration_ms') AS durations
    FROM line_documents
)
SELECT line_no,
       if(json_type(title) = 'VARCHAR', title ->> '$', NULL) AS Movie_Title,
       if(json_type(popularity) LIKE '%BIGINT', try_cast(popularity AS INT), NULL) AS Soundtrack_Popularity,
       if(json_type(track_count) LIKE '%BIGINT', try_cast(track_count AS INT), NULL) AS Total_Tracks,
       coalesce(array_to_string(
           [json_extract_string(n, '$') FOR n IN [coalesce(json_extract(c, '$.name'), c) FOR c IN credits]
            IF json_type(n) = 'VARCHAR' AND json_extract_string(n, '$') <> ''], ', '), '') AS Artists,
       coalesce(list_sum([try_cast(ms AS BIGINT) FOR ms IN durations IF json_type(ms) LIKE '%BIGINT']), 0)::BIGINT
           AS Total_Soundtrack_Duration_ms
FROM fields
