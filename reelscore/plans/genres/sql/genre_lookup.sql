SELECT asked_name, min(id) AS genre_id
FROM (SELECT name AS asked_name FROM genre_entries UNION VALUES ('aDVENTURE'), ('Nope'))
JOIN genre_entries ON lower(name) = lower(asked_name) AND id IS NOT NULL
GROUP BY asked_name
