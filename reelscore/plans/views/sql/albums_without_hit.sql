SELECT album_id, movie_title
FROM soundtracks_raw ANTI JOIN hits USING (album_id)
