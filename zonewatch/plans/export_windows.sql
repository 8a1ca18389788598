-- Every stored window row with the run and the thirteen report columns.
SELECT escenario, window_start, window_end, total_events, ok_events, hit_events, miss_ok_events, retry_events,
       dlq_count, throughput_per_min, latency_p50_ms, latency_p95_ms, hit_rate, retry_rate
FROM window_docs
