-- Gaps filled with the median of the bin as written, or of all runs; then names normalized.
SELECT
    normalized(seed) AS seed,
    normalized(bin_name) AS bin_name,
    coalesce(hits,
             CASE WHEN bin_name IS NOT NULL THEN median(hits) OVER (PARTITION BY bin_name) END,
             median(hits) OVER ()) AS hits,
    coalesce(total,
             CASE WHEN bin_name IS NOT NULL THEN median(total) OVER (PARTITION BY bin_name) END,
             median(total) OVER ()) AS total,
    coalesce(coverage_before,
             CASE WHEN bin_name IS NOT NULL THEN median(coverage_before) OVER (PARTITION BY bin_name) END,
             median(coverage_before) OVER ()) AS coverage_before,
    coalesce(coverage_after,
             CASE WHEN bin_name IS NOT NULL THEN median(coverage_after) OVER (PARTITION BY bin_name) END,
             median(coverage_after) OVER ()) AS coverage_after,
    coalesce(bin_weight,
             CASE WHEN bin_name IS NOT NULL THEN median(bin_weight) OVER (PARTITION BY bin_name) END,
             median(bin_weight) OVER ()) AS bin_weight,
    coalesce(times_executed,
             CASE WHEN bin_name IS NOT NULL THEN median(times_executed) OVER (PARTITION BY bin_name) END,
             median(times_executed) OVER ()) AS times_executed
FROM repaired_runs
