-- The whole history in one row.
SELECT count(*) AS total_records, count(DISTINCT bin_name) AS total_bins, count(DISTINCT seed) AS total_seeds,
       floor(avg(coverage_before) * 1e4 + 0.500001) / 1e4 AS avg_coverage_before,
       floor(avg(coverage_after) * 1e4 + 0.500001) / 1e4 AS avg_coverage_after,
       floor(avg(improvement) * 1e4 + 0.500001) / 1e4 AS avg_improvement,
       floor(stddev_samp(improvement) * 1e4 + 0.500001) / 1e4 AS std_improvement,
       trunc(sum(hits))::BIGINT AS total_hits,
       trunc(sum(times_executed))::BIGINT AS total_executions,
       floor(avg(bin_weight) * 1e4 + 0.500001) / 1e4 AS avg_bin_weight,
       floor(avg(weighted_priority) * 1e4 + 0.500001) / 1e4 AS avg_weighted_priority,
       floor(100 * avg(if(round(improvement, 9) > 0, 1, 0)) * 1e2 + 0.50000001) / 1e2 AS pct_improved,
       floor(avg(execution_efficiency) * 1e6 + 0.5001) / 1e6 AS avg_exec_efficiency,
       floor(avg(hit_rate_consistency) * 1e4 + 0.500001) / 1e4 AS avg_hit_rate_consistency
FROM run_metrics
