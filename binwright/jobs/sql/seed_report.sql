-- Gain, spread, reach and reliability of each seed.
SELECT seed, avg(improvement) AS avg_improvement, coalesce(stddev_samp(improvement), 0) AS std_improvement,
       max(improvement) AS max_improvement, count(*) AS run_count, avg(weighted_improvement) AS avg_weighted_imp,
       avg(execution_efficiency) AS avg_exec_efficiency, count(DISTINCT bin_name) AS bins_covered,
       sum(hits) AS total_hits, sum(times_executed) AS total_exec,
       avg_improvement / (std_improvement + 1e-9) AS reliability,
       avg_weighted_imp / (std_improvement + 1e-9) AS weighted_reliability
FROM run_metrics
GROUP BY seed
