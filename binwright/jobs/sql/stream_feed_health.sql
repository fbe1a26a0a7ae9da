-- Repeats and faults in each hour of the feed.
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
       sum(deliveries)::BIGINT AS deliveries, count(*) AS run_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(finished_at) > 3600000000) AS late_runs,
       count(*) FILTER (finished_at IS NULL) AS undated_runs,
       count(*) FILTER (seed || bin_name IS NULL
                        OR hits + total + coverage_before + coverage_after + bin_weight + times_executed IS NULL)
         AS incomplete_runs,
       count(*) FILTER (coverage_before NOT BETWEEN 0 AND 1 OR coverage_after NOT BETWEEN 0 AND 1 OR bin_weight < 0
                        OR hits < 0 OR times_executed <= 0 OR hits > times_executed) AS invalid_runs
FROM raw_feed
GROUP BY 1
