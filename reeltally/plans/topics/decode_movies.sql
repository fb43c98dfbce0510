SELECT movie_id, title, genres FROM decoded_movies
