-- Stored windows re-aggregated into epoch-aligned five-minute buckets of window end.
SELECT escenario, make_timestamp((epoch_us(window_end) // 300000000) * 300000000) AS bucket_start,
       count(*)::BIGINT AS windows, max(throughput_per_min) AS throughput_max,
       avg(latency_p50_ms) AS p50_avg, avg(latency_p95_ms) AS p95_avg,
       avg(hit_rate) AS hit_rate_avg, avg(retry_rate) AS retry_rate_avg,
       max(ok_events) AS ok_max, max(retry_events) AS retry_max, max(dlq_count) AS dlq_max
FROM window_docs GROUP BY ALL
