-- The last run of each seed on each bin.
SELECT seed, bin_name, hits, total, coverage_before, coverage_after, bin_weight, times_executed, run_id, finished_at
FROM tidy_feed
WHERE finished_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seed, bin_name ORDER BY finished_at DESC, run_id DESC) = 1
