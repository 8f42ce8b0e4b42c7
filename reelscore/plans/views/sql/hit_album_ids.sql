SELECT seq, album_id
FROM hits
