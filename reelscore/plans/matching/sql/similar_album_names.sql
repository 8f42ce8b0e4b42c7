WITH title_words AS (
    SELECT title, len(words) AS size, unnest(words) AS word
    FROM (SELECT title, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS words
          FROM movies GROUP BY title)
), name_words AS (
    SELECT id, len(words) AS size, unnest(words) AS word
    FROM (SELECT id,
                 list_distinct(regexp_extract_all(lower(regexp_extract(name, '^[^(\[]*')), '[\p{L}\p{N}]+')) AS words
          FROM album_catalog)
)
SELECT title, id AS album_id, count(*) / (t.size + n.size - count(*)) AS similarity
FROM title_words t JOIN name_words n USING (word)
GROUP BY title, id, t.size, n.size
HAVING 5 * count(*) >= 4 * (t.size + n.size - count(*))
