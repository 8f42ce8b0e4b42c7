SELECT album_id, movie_title,
       if(c.id IS NULL, album_details.popularity, c.popularity) AS popularity,
       if(c.id IS NULL, album_details.label, c.label) AS label,
       note
FROM soundtracks_raw LEFT JOIN album_catalog c ON c.id = album_id
