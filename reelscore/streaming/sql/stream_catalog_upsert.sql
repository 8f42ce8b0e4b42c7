SELECT album_id, response_id, timezone('UTC', calls.requested_at) AS requested_at, name, label, total_tracks, popularity
FROM calls JOIN parse_album_responses USING (response_id, album_id)
WHERE outcome IN ('ok', 'not_found')
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY calls.requested_at DESC, response_id DESC) = 1
        AND outcome = 'ok'
