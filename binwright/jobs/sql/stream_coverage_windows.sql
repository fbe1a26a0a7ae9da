-- Each bin's runs in every seven-day window that starts at a UTC midnight.
SELECT (make_timestamp(epoch_us(finished_at))::DATE - back::INT)::TIMESTAMP AS window_start,
       window_start + INTERVAL 7 DAYS AS window_end,
       bin_name, count(*) AS run_count, avg(coverage_before) AS avg_coverage_before,
       avg(improvement) AS avg_improvement, max(coverage_after) AS best_coverage_after
FROM (SELECT *, unnest(range(7)) AS back FROM tidy_feed WHERE finished_at IS NOT NULL)
GROUP BY window_start, bin_name
