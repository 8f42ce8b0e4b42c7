SELECT *, row_number() OVER (ORDER BY count DESC, Composer)::INT AS rank
FROM composer_frequencies
QUALIFY rank <= 3
