SELECT genre_id, row_number() OVER (PARTITION BY genre_id ORDER BY count(*) DESC, Composer)::INT AS rank,
       Composer, count(*) AS count
FROM (SELECT genre_id, trim(unnest(string_split(Artists, ',')), ' ') AS Composer
      FROM genre_films JOIN soundtracks USING (title_lower))
GROUP BY genre_id, Composer
QUALIFY rank <= 3
