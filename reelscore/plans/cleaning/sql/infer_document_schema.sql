WITH RECURSIVE walk AS (
    SELECT line_no, NULL::VARCHAR AS path, doc::JSON AS value
    FROM line_documents
    UNION ALL
    SELECT line_no, if(json_type(walk.value) = 'ARRAY', walk.path || '[]', concat_ws('.', walk.path, child.key)),
           child.value
    FROM walk, json_each(walk.value) child
    WHERE json_type(walk.value) IN ('ARRAY', 'OBJECT')
)
SELECT path,
       CASE coalesce(json_type(value), 'NULL')
           WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float' WHEN 'NULL' THEN 'null'
           WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' ELSE lower(json_type(value))
       END AS json_type,
       count(*) AS value_count, count(DISTINCT line_no) AS line_count
FROM walk
WHERE path IS NOT NULL
GROUP BY ALL
