-- Seconds from window end to the parsed write time of each stored window row.
WITH d AS (
  SELECT escenario, doc_id, window_end,
         CASE WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
              THEN try_cast(ingested_at AS TIMESTAMPTZ) END AS ingested_at
  FROM window_docs
)
SELECT escenario, doc_id, window_end, ingested_at,
       round(((epoch_us(ingested_at) - epoch_us(window_end)) / 1e6)::DOUBLE::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS viz_latency_s
FROM d WHERE ingested_at IS NOT NULL
