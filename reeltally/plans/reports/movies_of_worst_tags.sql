SELECT tag, movie_id, title, rating_count, avg_rating FROM report_breakdown WHERE origin = 'topics'
