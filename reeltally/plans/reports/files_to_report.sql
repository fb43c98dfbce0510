SELECT report, tag, movie_id, title, rating_count, avg_rating FROM all_reports WHERE origin = 'files'
