SELECT * REPLACE (to_json(genre_ids)::VARCHAR AS genre_ids, timezone('UTC', fetched_at) AS fetched_at)
FROM movies
