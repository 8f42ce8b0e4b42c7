SELECT album_id, movie_title, seq, search_term
FROM soundtracks_raw JOIN first_hits USING (album_id)
