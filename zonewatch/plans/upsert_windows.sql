-- One row per doc_id: latest parsed ingested_at, unparseable times last, then the larger run.
WITH d AS (
  SELECT *, CASE WHEN regexp_matches(ingested_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                 THEN try_cast(ingested_at AS TIMESTAMPTZ) END AS parsed
  FROM window_docs
)
SELECT doc_id, escenario, window_start, window_end, total_events, ok_events, hit_events, miss_ok_events,
       retry_events, dlq_count, throughput_per_min, latency_p50_ms, latency_p95_ms, hit_rate, retry_rate, ingested_at
FROM d
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY parsed IS NOT NULL DESC, parsed DESC, escenario DESC) = 1
