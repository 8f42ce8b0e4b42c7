-- Each movie once per distinct non-null genre id.
SELECT *, unnest(list_distinct(genre_ids)) AS genre_id
FROM films
