-- Lag per run, sample, group and topic: sums over distinct partition rows, clamped after summing.
WITH s AS (SELECT DISTINCT * FROM offset_snapshots)
SELECT escenario, sample_ts, group_id, topic, sum(end_offset)::BIGINT AS end_offsets,
       sum(coalesce(committed, 0))::BIGINT AS committed,
       greatest(0, sum(end_offset) - sum(coalesce(committed, 0)))::BIGINT AS lag,
       count(DISTINCT partition)::BIGINT AS partitions
FROM s GROUP BY ALL
