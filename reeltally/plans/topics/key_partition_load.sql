SELECT partition_count, CAST(checksum % partition_count AS INTEGER) AS target_partition,
    CAST(sum(records) AS BIGINT) AS record_count, count(*) AS key_count, max(records) AS top_key_records
FROM (SELECT msg_key, count(*) AS records, unnest([8, 32]) AS partition_count FROM rating_messages GROUP BY msg_key)
JOIN key_checksums USING (msg_key)
GROUP BY ALL
