-- The features that all runs of a seed share.
SELECT seed, avg_improvement AS seed_avg_improvement, std_improvement AS seed_std_improvement,
       max_improvement AS seed_max_improvement, run_count AS seed_run_count, avg_weighted_imp AS seed_avg_weighted_imp,
       avg_exec_efficiency AS seed_avg_exec_efficiency, total_hits AS seed_total_hits, total_exec AS seed_total_exec,
       bins_covered AS seed_bins_covered, row_number() OVER (ORDER BY seed) - 1 AS seed_encoded
FROM seed_report
