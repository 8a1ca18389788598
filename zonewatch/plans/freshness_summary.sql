-- Count, min, value at positions floor(n/2) and floor(0.95 n), and max of freshness per run.
WITH d AS (
  SELECT escenario,
         CASE WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
              THEN try_cast(ingested_at AS TIMESTAMPTZ) END AS ing, window_end
  FROM window_docs
),
l AS (
  SELECT escenario, ((epoch_us(ing) - epoch_us(window_end)) / 1e6)::DOUBLE AS lag FROM d WHERE ing IS NOT NULL
),
r AS (
  SELECT escenario, lag, row_number() OVER (PARTITION BY escenario ORDER BY lag) - 1 AS pos,
         count(*) OVER (PARTITION BY escenario) AS n
  FROM l
)
SELECT escenario, any_value(n)::BIGINT AS n,
       round(min(lag)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS min_s,
       round(max(CASE WHEN pos = floor(n / 2) THEN lag END)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS p50_s,
       round(max(CASE WHEN pos = floor(n * 0.95) THEN lag END)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS p95_s,
       round(max(lag)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS max_s
FROM r GROUP BY escenario
