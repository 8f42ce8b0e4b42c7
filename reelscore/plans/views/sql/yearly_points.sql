-- The rating and soundtrack popularity of every pair that has both.
SELECT release_year, vote_average AS x, Soundtrack_Popularity AS y
FROM films JOIN soundtracks USING (title_lower)
WHERE x IS NOT NULL AND y IS NOT NULL
