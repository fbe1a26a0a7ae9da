-- Runs on the other side of 0.60 than their bin's run before.
SELECT run_id, bin_name, seed, finished_at, if(coverage_after < 0.6, 'fell', 'recovered') AS direction,
       lag(coverage_after) OVER (PARTITION BY bin_name ORDER BY finished_at, run_id) AS previous_coverage,
       coverage_after
FROM tidy_feed
WHERE finished_at IS NOT NULL AND coverage_after IS NOT NULL
QUALIFY (previous_coverage < 0.6) != (coverage_after < 0.6)
