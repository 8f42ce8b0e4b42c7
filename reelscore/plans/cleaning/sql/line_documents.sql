-- The exported lines that are JSON objects, with their album id if they have one.
SELECT line_no, doc,
       nullif(if(json_type(doc, '$.album_info.album_id') = 'VARCHAR', doc ->> '$.album_info.album_id', NULL), '')
           AS album_id
FROM (SELECT line_no, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
      FROM soundtrack_lines)
WHERE doc IS NOT NULL
