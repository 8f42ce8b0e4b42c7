SELECT movie_id, search_term, status,
       if(status = 'no_hit', 'the search has no results', 'the top hit has no album id') AS reason
FROM searched_movies
WHERE status <> 'stored'
