SELECT topic, msg_partition, count(*) AS message_count, count(DISTINCT msg_key) AS key_count
FROM published_lines GROUP BY topic, msg_partition
