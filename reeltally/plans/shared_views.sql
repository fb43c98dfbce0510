WITH

-- The stored rows that count.
usable_ratings AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND NOT isnan(rating)),
finite_ratings AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND isfinite(rating)),
user_ratings AS (SELECT * FROM finite_ratings WHERE user_id IS NOT NULL),
dated_ratings AS (
    SELECT *, DATE '1970-01-01' + CAST(event_epoch // 86400 AS INTEGER) AS event_day
    FROM finite_ratings WHERE event_epoch BETWEEN 1 AND 4102444799
),
links AS (SELECT DISTINCT user_id, movie_id FROM user_ratings),
usable_tags AS (SELECT * FROM movie_tags WHERE movie_id IS NOT NULL AND tag IS NOT NULL),
movie_genres AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE movie_id IS NOT NULL AND trim(piece, ' ') <> ''
),
stored_worst_tags AS (
    SELECT tag FROM usable_tags JOIN usable_ratings USING (movie_id)
    GROUP BY tag HAVING count(*) > 10 ORDER BY avg(rating), tag LIMIT 5
),

-- The fields of CSV lines and of messages, as text.
all_lines AS (
    SELECT 'movies' AS topic, * FROM movie_lines
    UNION ALL SELECT 'ratings', * FROM rating_lines
    UNION ALL SELECT 'tags', * FROM tag_lines
),
line_fields AS (
    SELECT topic, file_name, line_no,
        CASE WHEN topic <> 'movies' THEN pieces[1] END AS user_id_text,
        CASE WHEN topic = 'movies' THEN pieces[1] ELSE pieces[2] END AS movie_id_text,
        CASE WHEN topic = 'movies' THEN pieces[2] END AS title,
        CASE WHEN topic = 'movies' THEN pieces[3] END AS genres,
        CASE WHEN topic = 'ratings' THEN pieces[3] END AS rating_text,
        CASE WHEN topic = 'tags' THEN pieces[3] END AS tag,
        CASE WHEN topic <> 'movies' THEN pieces[4] END AS timestamp_text
    FROM (
        SELECT *, [
            CASE WHEN regexp_full_match(piece, '"([^"]|"")*"') THEN replace(piece[2:-2], '""', '"') ELSE piece END
            FOR piece IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS pieces
        FROM all_lines WHERE line_no <> 1 AND line_text <> ''
    )
),
all_records AS (
    SELECT * REPLACE ('movies' AS topic) FROM movie_messages
    UNION ALL SELECT * REPLACE ('ratings' AS topic) FROM rating_messages
    UNION ALL SELECT * REPLACE ('tags' AS topic) FROM tag_messages
),
record_fields AS (
    SELECT * EXCLUDE (body), body IS NOT NULL AS is_object,
        CASE WHEN topic <> 'movies' THEN body ->> '$.userId' END AS user_id_text,
        body ->> '$.movieId' AS movie_id_text,
        CASE WHEN topic = 'movies' THEN body ->> '$.title' END AS title,
        CASE WHEN topic = 'movies' THEN body ->> '$.genres' END AS genres,
        CASE WHEN topic = 'ratings' THEN body ->> '$.rating' END AS rating_text,
        CASE WHEN topic = 'tags' THEN body ->> '$.tag' END AS tag,
        CASE WHEN topic <> 'movies' THEN body ->> '$.timestamp' END AS timestamp_text
    FROM (
        SELECT * REPLACE (CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body)
        FROM (SELECT *, try(decode(msg_value)) AS body FROM all_records)
    )
),

-- Both kinds of fields converted. The origin is 'files' or 'topics'.
converted AS (
    SELECT *,
        CASE
            WHEN origin = 'topics' AND coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
            WHEN NOT is_object THEN 'not_an_object'
            WHEN movie_id IS NULL THEN 'bad_movie_id'
            WHEN topic = 'ratings' AND rating IS NULL THEN 'bad_rating'
            WHEN topic = 'tags' AND tag IS NULL THEN 'no_tag'
        END AS reason
    FROM (
        SELECT *, integers[1] AS user_id, integers[2] AS movie_id, integers[3] AS event_epoch,
            CASE WHEN regexp_full_match(rating_text, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|Infinity)\s*')
                THEN try_cast(regexp_replace(rating_text, '[dDfF]?\s*$', '') AS DOUBLE) END AS rating
        FROM (
            SELECT *, [
                CASE WHEN regexp_full_match(number, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                    THEN try_cast(
                        regexp_extract(number, '-|$') || '0' || regexp_extract(number, '^[\s+-]*(\d*)', 1) AS BIGINT
                    ) END
                FOR number IN [user_id_text, movie_id_text, timestamp_text]
            ] AS integers
            FROM (
                SELECT 'files' AS origin, * FROM line_fields
                UNION ALL BY NAME SELECT 'topics' AS origin, * FROM record_fields
            )
        )
    )
),
accepted AS (SELECT * FROM converted WHERE reason IS NULL),
decoded_movies AS (SELECT * FROM accepted WHERE origin = 'topics' AND topic = 'movies'),
decoded_ratings AS (SELECT * EXCLUDE (tag) FROM accepted WHERE origin = 'topics' AND topic = 'ratings'),
decoded_tags AS (SELECT * EXCLUDE (rating) FROM accepted WHERE origin = 'topics' AND topic = 'tags'),
dated_decoded_ratings AS (
    SELECT *, DATE '1970-01-01' + CAST(event_epoch // 86400 AS INTEGER) AS event_day
    FROM decoded_ratings WHERE event_epoch BETWEEN 1 AND 4102444799
),

-- The CRC-32 of every key, bit by bit: each byte is mixed in once and followed by seven more shifts.
key_checksums AS (
    SELECT msg_key, xor(4294967295, list_reduce(
        flatten([
            [CAST('0x' || substr(hex(msg_key), 2 * position + 1, 2) AS BIGINT), 0, 0, 0, 0, 0, 0, 0]
            FOR position IN range(octet_length(msg_key))
        ]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
        4294967295
    )) AS checksum
    FROM (
        SELECT msg_key FROM all_records
        UNION SELECT encode(movie_id_text) FROM line_fields
        UNION SELECT encode(CAST(movie_id AS VARCHAR)) FROM ratings
    )
    WHERE msg_key IS NOT NULL
),
published_lines AS (
    SELECT line_fields.*, movie_id_text AS msg_key, CAST(coalesce(checksum % 3, 0) AS INTEGER) AS msg_partition
    FROM line_fields LEFT JOIN key_checksums ON key_checksums.msg_key = encode(movie_id_text)
),

-- The three reports, for each origin.
report_titles AS (SELECT origin, movie_id, title FROM accepted WHERE topic = 'movies'),
report_pairs AS (
    SELECT origin, movie_id, t.tag, r.rating
    FROM (SELECT * FROM accepted WHERE topic = 'tags') t
    JOIN (SELECT * FROM accepted WHERE topic = 'ratings') r USING (origin, movie_id)
),
report_top_movies AS (
    SELECT *
    FROM (
        SELECT origin, movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
        FROM accepted WHERE topic = 'ratings' GROUP BY origin, movie_id HAVING count(*) > 10
    )
    LEFT JOIN report_titles USING (origin, movie_id)
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY avg_rating DESC, movie_id, title NULLS FIRST) <= 5
),
report_worst_tags AS (
    SELECT origin, tag, count(*) AS rating_count, avg(rating) AS avg_rating
    FROM report_pairs GROUP BY origin, tag HAVING count(*) > 10
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY avg(rating), tag) <= 5
),
report_breakdown AS (
    SELECT *
    FROM (
        SELECT origin, tag, movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
        FROM report_pairs SEMI JOIN report_worst_tags USING (origin, tag) GROUP BY origin, tag, movie_id
    )
    LEFT JOIN report_titles USING (origin, movie_id)
),
all_reports AS (
    SELECT 'top_rated_movies' AS report, * FROM report_top_movies
    UNION ALL BY NAME SELECT 'worst_rated_tags' AS report, * FROM report_worst_tags
    UNION ALL BY NAME SELECT 'movies_of_worst_tags' AS report, * FROM report_breakdown
)
