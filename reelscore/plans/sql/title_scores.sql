-- The highest soundtrack popularity under each title.
SELECT title_lower, max(Soundtrack_Popularity) AS score
FROM soundtracks
GROUP BY ALL
