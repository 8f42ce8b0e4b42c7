SELECT album_id, Movie_Title
FROM soundtracks SEMI JOIN films USING (title_lower)
