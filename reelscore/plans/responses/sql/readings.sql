-- The calls that state a popularity, timed in UTC.
SELECT album_id, response_id, timezone('UTC', requested_at) AS read_at, popularity
FROM calls JOIN parse_album_responses USING (response_id, album_id)
WHERE popularity IS NOT NULL
