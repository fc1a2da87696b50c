-- Message values sent more than once.
SELECT value, COUNT(*) AS copies, COUNT(DISTINCT partition) AS partitions,
       MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp
FROM topic_messages WHERE value IS NOT NULL GROUP BY value HAVING COUNT(*) >= 2
