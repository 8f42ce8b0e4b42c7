SELECT response_id, album_id,
       CASE WHEN doc IS NOT NULL THEN 'ok' WHEN http_status = 200 THEN 'bad_body'
            WHEN http_status = 404 THEN 'not_found' ELSE 'failed' END AS outcome,
       if(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS name,
       if(json_type(doc, '$.album_type') = 'VARCHAR', doc ->> '$.album_type', NULL) AS album_type,
       if(json_type(doc, '$.label') = 'VARCHAR', doc ->> '$.label', NULL) AS label,
       if(json_type(doc, '$.total_tracks') LIKE '%BIGINT', try_cast(doc ->> '$.total_tracks' AS INT), NULL)
           AS total_tracks,
       if(json_type(doc, '$.popularity') LIKE '%BIGINT', try_cast(doc ->> '$.popularity' AS INT), NULL) AS popularity,
       if(doc IS NULL, NULL, coalesce(json_array_length(doc, '$.tracks.items'), 0))::INT AS listed_tracks,
       if(doc IS NULL, NULL, coalesce(list_sum(
           [try_cast(ms AS BIGINT) FOR ms IN json_extract(doc, '$.tracks.items[*].duration_ms')
            IF json_type(ms) LIKE '%BIGINT']), 0))::BIGINT AS duration_ms
FROM calls
