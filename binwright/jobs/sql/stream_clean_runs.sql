-- Each run of the feed, cleaned with the medians of the history.
WITH by_bin AS (
  SELECT bin_name, median(COLUMNS(* EXCLUDE (seed, bin_name))) FROM repaired_runs GROUP BY bin_name
), overall AS (
  SELECT median(COLUMNS(* EXCLUDE (seed, bin_name))) FROM repaired_runs
)
SELECT f.run_id, f.finished_at, f.seed, f.bin_name,
       coalesce(f.hits, b.hits, o.hits) AS hits,
       coalesce(f.total, b.total, o.total) AS total,
       coalesce(f.coverage_before, b.coverage_before, o.coverage_before) AS coverage_before,
       coalesce(f.coverage_after, b.coverage_after, o.coverage_after) AS coverage_after,
       coalesce(f.bin_weight, b.bin_weight, o.bin_weight) AS bin_weight,
       coalesce(f.times_executed, b.times_executed, o.times_executed) AS times_executed
FROM tidy_feed f
JOIN raw_feed written ON written.run_id = f.run_id
LEFT JOIN by_bin b ON b.bin_name = written.bin_name
CROSS JOIN overall o
