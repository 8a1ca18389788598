-- Backlog per run and sample: main, retry and dead-letter lag, total, relative time.
WITH lag AS (
WITH s AS (SELECT DISTINCT * FROM offset_snapshots)
SELECT escenario, sample_ts, group_id, topic, sum(end_offset)::BIGINT AS end_offsets,
       sum(coalesce(committed, 0))::BIGINT AS committed,
       greatest(0, sum(end_offset) - sum(coalesce(committed, 0)))::BIGINT AS lag,
       count(DISTINCT partition)::BIGINT AS partitions
FROM s GROUP BY ALL
),
p AS (
  SELECT escenario, sample_ts,
         coalesce(sum(CASE WHEN group_id = 'handlers' AND topic = 'queries.main' THEN lag END), 0)::BIGINT AS lag_main,
         coalesce(sum(CASE WHEN group_id = 'retry-handlers' AND topic = 'queries.retry' THEN lag END), 0)::BIGINT AS lag_retry,
         coalesce(sum(CASE WHEN group_id = 'handlers' AND topic = 'queries.dlq' THEN lag END), 0)::BIGINT AS lag_dlq
  FROM lag GROUP BY ALL
)
SELECT escenario, sample_ts,
       round(((epoch_us(sample_ts) - epoch_us(min(sample_ts) OVER (PARTITION BY escenario))) / 1e6)::DOUBLE::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS t_rel,
       round((epoch_us(sample_ts) / 1e6)::DOUBLE::VARCHAR::DECIMAL(38, 18), 3)::DOUBLE AS ts,
       lag_main, lag_retry, lag_dlq, (lag_main + lag_retry + lag_dlq)::BIGINT AS lag_total
FROM p
