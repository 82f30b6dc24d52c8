SELECT anomaly.symbol, anomaly.ts, anomaly.price::DOUBLE AS price,
    anomaly.pct_change::DOUBLE AS pct_change,
    count(follower.ts) AS followers,
    count(*) FILTER (abs(follower.pct_change) > 1) AS further_anomalies,
    max(follower.price)::DOUBLE AS high_after, min(follower.price)::DOUBLE AS low_after,
    arg_max(follower.price, follower.ts)::DOUBLE AS last_after,
    sign(arg_max(follower.price, follower.ts) - anomaly.price) = -sign(anomaly.pct_change)
        AS reversed
FROM $ticks_in_force AS anomaly
LEFT JOIN $ticks_in_force AS follower ON follower.symbol = anomaly.symbol
    AND follower.ts > anomaly.ts AND follower.ts <= anomaly.ts + INTERVAL 60 SECONDS
WHERE abs(anomaly.pct_change) > 1
GROUP BY anomaly.symbol, anomaly.ts, anomaly.price, anomaly.pct_change
