-- Peak and mean backlog, recovery and drain time per run.
WITH s AS (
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
),
m AS (
  SELECT escenario, max(lag_total) AS mt, avg(lag_total) AS at, max(lag_main) AS mm, max(t_rel) AS last_t
  FROM s GROUP BY escenario
),
pk AS (
  SELECT m.escenario, min(CASE WHEN s.lag_total = m.mt THEN s.t_rel END) AS pt,
         min(CASE WHEN s.lag_main = m.mm THEN s.t_rel END) AS pm
  FROM s JOIN m USING (escenario) GROUP BY m.escenario
),
e AS (
  SELECT m.escenario,
         min(CASE WHEN s.t_rel >= pk.pt AND s.lag_total <= greatest(1.0, 0.05 * m.mt) THEN s.t_rel END) AS rt,
         min(CASE WHEN s.t_rel >= pk.pm AND s.lag_main = 0 THEN s.t_rel END) AS dt
  FROM s JOIN m USING (escenario) JOIN pk USING (escenario) GROUP BY m.escenario
)
SELECT m.escenario,
       round(m.mt::DOUBLE::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS backlog_max,
       round(m.at::DOUBLE::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS backlog_avg,
       round((CASE WHEN m.mt = 0 THEN 0.0 ELSE coalesce(e.rt, m.last_t) - pk.pt END)::DOUBLE::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS recovery_time_s,
       round((CASE WHEN m.mm = 0 THEN 0.0 ELSE coalesce(e.dt, m.last_t) - pk.pm END)::DOUBLE::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS drain_time_main_s
FROM m JOIN pk USING (escenario) JOIN e USING (escenario)
