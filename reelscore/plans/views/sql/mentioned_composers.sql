SELECT album_id, position, trim(piece, ' ') AS Composer
FROM artist_pieces
