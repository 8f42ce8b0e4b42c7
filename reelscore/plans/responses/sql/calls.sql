-- Each call once, with its body as a document if it succeeded with a complete JSON object.
SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
FROM (SELECT DISTINCT * FROM album_responses)
