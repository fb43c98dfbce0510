SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS record_count, CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_count,
    count(*) FILTER (gap > 0) AS gap_count, coalesce(max(gap), 0) AS largest_gap
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1 AS gap
    FROM all_records
)
GROUP BY topic, msg_partition
