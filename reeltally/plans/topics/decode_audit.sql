SELECT topic, count(msg_offset) AS raw_count, count(msg_offset) - count(reason) AS decoded_count,
    count(reason) AS dropped_count
FROM (VALUES ('movies'), ('ratings'), ('tags')) names(topic)
LEFT JOIN (SELECT * FROM converted WHERE origin = 'topics') USING (topic)
GROUP BY topic
