-- Each run of the feed once, as written, with null for NaN and its number of deliveries.
SELECT run_id, finished_at, received_at, seed, bin_name,
    if(isnan(hits), NULL, hits::DOUBLE) AS hits,
    if(isnan(total), NULL, total::DOUBLE) AS total,
    if(isnan(coverage_before), NULL, coverage_before::DOUBLE) AS coverage_before,
    if(isnan(coverage_after), NULL, coverage_after::DOUBLE) AS coverage_after,
    if(isnan(bin_weight), NULL, bin_weight::DOUBLE) AS bin_weight,
    if(isnan(times_executed), NULL, times_executed::DOUBLE) AS times_executed,
    count(*) AS deliveries
FROM run_feed
GROUP BY ALL
