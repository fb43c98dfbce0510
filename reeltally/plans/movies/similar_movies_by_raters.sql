WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience FROM links),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_users,
        count(*) / sqrt(a.audience * b.audience) AS similarity
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience HAVING count(*) >= 3
)
SELECT movie_id,
    CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS INTEGER) AS place,
    similar_id, common_users, similarity
FROM pairs QUALIFY place <= 5
