-- Windows that end in the last half hour of their run, in one-minute buckets of window end.
SELECT escenario, time_bucket(INTERVAL 1 MINUTE, window_end) AS bucket_start, count(*) AS windows,
       max(throughput_per_min) AS throughput_max, avg(latency_p50_ms) AS p50_avg, avg(latency_p95_ms) AS p95_avg,
       avg(hit_rate) AS hit_rate_avg, avg(retry_rate) AS retry_rate_avg,
       max(ok_events) AS ok_max, max(retry_events) AS retry_max, max(dlq_count) AS dlq_max
FROM window_docs
JOIN (SELECT escenario, max(window_end) AS last FROM window_docs GROUP BY escenario) USING (escenario)
WHERE window_end >= last - INTERVAL 30 MINUTE
GROUP BY escenario, bucket_start
