-- The features that all runs of a bin share.
SELECT bin_name, avg(coverage_before) AS bin_avg_coverage,
       coalesce(stddev_samp(coverage_before), 0) AS bin_std_coverage,
       avg(bin_weight) AS bin_avg_weight, sum(hits) AS bin_total_hits, sum(times_executed) AS bin_total_exec,
       count(*) AS bin_record_count, avg(improvement) AS bin_avg_improvement,
       row_number() OVER (ORDER BY bin_name) - 1 AS bin_name_encoded
FROM run_metrics
GROUP BY bin_name
