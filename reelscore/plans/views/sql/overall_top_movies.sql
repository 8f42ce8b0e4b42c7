SELECT row_number() OVER (ORDER BY vote_average DESC, movie_id)::INT AS rank, movie_id, title, vote_average, score
FROM (SELECT * FROM films JOIN title_scores USING (title_lower)
      WHERE vote_count > 10000 AND score IS NOT NULL AND vote_average IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY title ORDER BY vote_average DESC, movie_id) = 1)
QUALIFY rank <= 10
