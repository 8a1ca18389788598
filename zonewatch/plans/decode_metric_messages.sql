-- Typed metric events from JSON-object messages; a field of another JSON type is null.
WITH m AS (
  SELECT msg_partition, msg_offset, msg_value AS j FROM metric_wire
  WHERE msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
),
t AS (
  SELECT *,
    CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN json_extract_string(j, '$.event_time') END AS et
  FROM m
)
SELECT msg_partition, msg_offset,
  CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
  CASE WHEN json_type(j, '$.consumer_id') = 'VARCHAR' THEN json_extract_string(j, '$.consumer_id') END AS consumer_id,
  CASE WHEN json_type(j, '$.tipo') = 'VARCHAR' THEN json_extract_string(j, '$.tipo') END AS tipo,
  CASE WHEN json_type(j, '$.zona') = 'VARCHAR' THEN json_extract_string(j, '$.zona') END AS zona,
  CASE WHEN json_type(j, '$.outcome') = 'VARCHAR' THEN json_extract_string(j, '$.outcome') END AS outcome,
  CASE WHEN json_type(j, '$.retry_count') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(j, '$.retry_count') AS INTEGER) END AS retry_count,
  CASE WHEN json_type(j, '$.retried') = 'BOOLEAN' THEN json_extract(j, '$.retried')::BOOLEAN END AS retried,
  CASE WHEN json_type(j, '$.latencia_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.latencia_ms')::DOUBLE END AS latencia_ms,
  CASE WHEN json_type(j, '$.created_at') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.created_at')::DOUBLE END AS created_at,
  CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.ts')::DOUBLE END AS ts,
  CASE WHEN regexp_matches(et, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
       THEN try_cast(et AS TIMESTAMPTZ) END AS event_time
FROM t
