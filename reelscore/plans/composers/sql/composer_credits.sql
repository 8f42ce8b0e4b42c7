-- Every composer, album and movie that the title join brings together.
SELECT unnest(list_distinct([a FOR a IN album_info.artists IF a <> ''])) AS composer, album_id, movie_id
FROM films JOIN soundtracks_raw ON title_lower = lower(movie_title)
