SELECT decode(msg_key) AS msg_key, CAST(checksum % 3 AS INTEGER) AS msg_partition, usable_ratings.*
FROM usable_ratings JOIN key_checksums ON msg_key = encode(CAST(movie_id AS VARCHAR))
