-- Producer retries collapse to their lowest offset per topic partition.
SELECT topic, topic_partition, min(msg_offset) AS msg_offset, count(*)::BIGINT AS copies
FROM view_topic_log
GROUP BY topic, topic_partition, payload, created_at
