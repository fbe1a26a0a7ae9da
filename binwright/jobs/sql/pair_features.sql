-- The record of each seed on each bin.
SELECT seed, bin_name, avg(improvement) AS seedbin_avg_improvement, count(*) AS seedbin_count,
       avg(hits) AS seedbin_avg_hits, avg(times_executed) AS seedbin_avg_exec,
       avg(weighted_improvement) AS seedbin_weighted_imp
FROM run_metrics
GROUP BY ALL
