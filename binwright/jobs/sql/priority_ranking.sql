-- All bins under both priority definitions.
SELECT bin_name, avg_weighted_priority AS mean_priority, avg_coverage_gap * avg_bin_weight AS profile_priority,
       row_number() OVER by_mean AS mean_rank,
       row_number() OVER (ORDER BY round(avg_coverage_gap * avg_bin_weight, 9) DESC, bin_name) AS profile_rank,
       sum(avg_weighted_priority) OVER by_mean / nullif(sum(avg_weighted_priority) OVER (), 0) AS cumulative_share
FROM bin_report
WINDOW by_mean AS (ORDER BY round(avg_weighted_priority, 9) DESC, bin_name)
