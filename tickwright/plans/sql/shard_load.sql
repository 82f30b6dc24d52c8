WITH elements AS (
    SELECT batch_id, shard, date_trunc('hour', received_at) AS hour_start,
        generate_subscripts(records, 1) AS pos, unnest(records).kinesis AS record
    FROM stream_batches
), traffic AS (
    SELECT shard, hour_start, count(*) AS record_count, sum(strlen(record.data)) AS data_bytes,
        count(record.data) FILTER (delivery > 1) AS redelivered
    FROM (
        SELECT *, row_number() OVER (PARTITION BY record.data ORDER BY batch_id, pos) AS delivery
        FROM elements
    )
    GROUP BY ALL
), top_keys AS (
    SELECT shard, hour_start, record.partitionkey AS top_key, count(*) AS top_key_records
    FROM elements WHERE top_key IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY shard, hour_start ORDER BY count(*) DESC, top_key) = 1
)
SELECT shard, hour_start, batches, coalesce(record_count, 0) AS record_count,
    coalesce(data_bytes, 0)::BIGINT AS data_bytes, coalesce(redelivered, 0) AS redelivered,
    top_key, coalesce(top_key_records, 0) AS top_key_records
FROM (
    SELECT shard, date_trunc('hour', received_at) AS hour_start, count(*) AS batches
    FROM stream_batches GROUP BY ALL
)
LEFT JOIN traffic USING (shard, hour_start)
LEFT JOIN top_keys USING (shard, hour_start)
