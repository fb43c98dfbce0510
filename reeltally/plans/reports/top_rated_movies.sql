SELECT movie_id, title, rating_count, avg_rating FROM report_top_movies WHERE origin = 'topics'
