WITH xs AS (
    SELECT title_lower, unnest(['vote_average', 'vote_count', 'popularity']) AS movie_metric,
           unnest([vote_average, vote_count, popularity]) AS x
    FROM films
), ys AS (
    SELECT title_lower,
           unnest(['Soundtrack_Popularity', 'Total_Tracks', 'Total_Soundtrack_Duration_ms']) AS soundtrack_metric,
           unnest([Soundtrack_Popularity, Total_Tracks, Total_Soundtrack_Duration_ms]) AS y
    FROM soundtracks
), combinations AS (
    SELECT movie_metric,
           unnest(['Soundtrack_Popularity', 'Total_Tracks', 'Total_Soundtrack_Duration_ms']) AS soundtrack_metric
    FROM (SELECT unnest(['vote_average', 'vote_count', 'popularity']) AS movie_metric)
)
SELECT movie_metric, soundtrack_metric, count(x) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM combinations
LEFT JOIN (SELECT * FROM xs JOIN ys USING (title_lower) WHERE x IS NOT NULL AND y IS NOT NULL)
    USING (movie_metric, soundtrack_metric)
GROUP BY ALL
