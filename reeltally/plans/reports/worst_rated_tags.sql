SELECT tag, rating_count, avg_rating FROM report_worst_tags WHERE origin = 'topics'
