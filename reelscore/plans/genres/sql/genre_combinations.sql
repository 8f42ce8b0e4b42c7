WITH RECURSIVE subsets AS (
    SELECT movie_id, vote_average, [genre_id] AS ids
    FROM genre_films
    UNION ALL
    SELECT s.movie_id, s.vote_average, list_append(ids, genre_id)
    FROM subsets s JOIN genre_films f ON f.movie_id = s.movie_id AND genre_id > ids[-1]
), counted AS (
    SELECT ids, count(*) AS movie_count, avg(vote_average) AS avg_rating,
           (SELECT count(DISTINCT movie_id) FROM genre_films) AS total
    FROM subsets
    GROUP BY ids
)
SELECT array_to_string(c.ids, ',') AS combination, len(c.ids)::INT AS genre_count, c.movie_count,
       c.movie_count / c.total / product(member.movie_count / c.total) AS lift, c.avg_rating
FROM counted c JOIN counted member ON len(member.ids) = 1 AND list_contains(c.ids, member.ids[1])
WHERE len(c.ids) > 1 AND c.movie_count * 1000 >= c.total
GROUP BY c.ids, c.movie_count, c.total, c.avg_rating
