-- Coverage, priority and effort of each bin.
SELECT bin_name,
       avg(coverage_before) AS avg_coverage_before,
       avg(coverage_after) AS avg_coverage_after,
       avg(coverage_after - coverage_before) AS avg_improvement,
       avg(1 - coverage_before) AS avg_coverage_gap,
       avg(bin_weight) AS avg_bin_weight,
       avg((1 - coverage_before) * bin_weight) AS avg_weighted_priority,
       sum(hits) AS total_hits,
       sum(times_executed) AS total_executions,
       count(*) AS record_count,
       avg((coverage_after - coverage_before) / times_executed) AS avg_exec_efficiency
FROM clean_runs
GROUP BY bin_name
