SELECT topic, msg_partition, msg_offset, reason FROM converted WHERE origin = 'topics' AND reason IS NOT NULL
