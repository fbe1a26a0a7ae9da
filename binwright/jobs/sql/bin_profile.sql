-- Each bin's typical run.
SELECT bin_name, avg(r.coverage_before) AS coverage_before, 1 - avg(r.coverage_before) AS coverage_gap,
       avg(r.bin_weight) AS bin_weight,
       floor((1 - avg(r.coverage_before)) * avg(r.bin_weight) * 1e4 + 0.500001) / 1e4 AS weighted_priority,
       avg(hits) AS hits, avg(total) AS total, avg(times_executed) AS times_executed,
       avg(hit_rate_computed) AS hit_rate_computed, avg(hit_rate_consistency) AS hit_rate_consistency,
       avg(total_hit_rate) AS total_hit_rate
FROM run_metrics r
GROUP BY bin_name
